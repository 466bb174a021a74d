"""Storage I/O: input tables, published results and temporary storage."""
