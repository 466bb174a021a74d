"""Tests that the language model is normalized and fits its data, and the baseline is exact."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import context_counts, contexts, lm_scoring
from playtally.llm.context_mixing import ContextMixer
from playtally.llm.contexts import Blocks, ContextSettings
from playtally.llm.lm_scoring import fit_language_model, score_texts
from playtally.llm.tallies import Tally, counted, pack_slices
from playtally.llm.tasks import split_on_value_change
from playtally.llm.unigram import build_vocabulary
from tests.llm.corpus import collect_by_id, documents, prose
from tests.measuring import get_plan_operators

CONTEXT_SETTINGS = ContextSettings(slot_bits=12)
TRAINING_TEXTS = [prose(seed, 150) for seed in range(200)] + [
    None,
    "",
    "É " + "x" * 99,
    prose(0, 150),
]


@pytest.fixture(scope="module")
def learned(spark):
    train_df = documents(spark, list(enumerate(TRAINING_TEXTS)))
    return fit_language_model(train_df, CONTEXT_SETTINGS), build_vocabulary(train_df)


def compute_log_odds_in_memory(model, leave_out=False):
    """Collect all the model's counts to the driver and return a log-odds lookup function."""
    counts = context_counts._Shard([model.counts.cells.runs.toArrow()], leave_out)
    return lambda cells: counts.log_odds(cells.ravel()).reshape(cells.shape)


def extract_bits_and_contexts(text):
    """Yield each byte the model encodes as a bit string, along with its four contexts."""
    padded = b"\n" * 8 + b" ".join((text or "").encode().lower().split()) + b"\n"
    for pos in range(8, len(padded)):
        word = re.search(rb"[\0- ]?[^\0- ]*\Z", padded[pos - 8 : pos])[0]
        yield f"{padded[pos]:08b}", [
            *(padded[pos - order : pos] for order in (1, 3, 5)),
            ("word", word),
        ]


def reference_code_length(text, next_byte_counts, mixer):
    """Compute a text's code length bit by bit, updating the weights every 256 bytes."""
    weights = mixer.weights[:, 0].astype(float)
    total_bits = 0
    gradients = np.zeros_like(weights)

    def log_odds(context, prefix):
        zeros, ones = (
            sum(
                n
                for byte, n in next_byte_counts[context].items()
                if byte.startswith(prefix + bit)
            )
            for bit in "01"
        )
        quantized = round(12 * math.log((ones + 0.1) / (zeros + 0.1))) or int(
            zeros + ones > 0
        )
        return max(min(quantized, 127), -127) / 12

    for pos, (byte, byte_contexts) in enumerate(extract_bits_and_contexts(text), 1):
        for bit_pos, bit in enumerate(map(int, byte)):
            inputs = np.array(
                [log_odds(context, byte[:bit_pos]) for context in byte_contexts]
            )
            gate = int(inputs.all())
            quantized_logit = max(
                min(math.floor(16 * weights[bit_pos, gate] @ inputs + 0.5), 191), -192
            )
            correction = mixer.corrections[
                24 * int("1" + byte[:bit_pos], 2) + quantized_logit // 16 + 12
            ]
            prob = 1 / (1 + math.exp(-quantized_logit / 16 - correction))
            total_bits -= math.log2(prob if bit else 1 - prob)
            gradients[bit_pos, gate] += (bit - prob) * inputs
        if pos % 256 == 0:
            weights += (0.002 * gradients).clip(-0.05, 0.05)
            gradients[:] = 0
    return total_bits


def test_scores_match_reference_bitwise_coder(spark, learned):
    next_byte_counts = defaultdict(Counter)
    for byte, byte_contexts in (
        pair for text in TRAINING_TEXTS for pair in extract_bits_and_contexts(text)
    ):
        for context in byte_contexts:
            next_byte_counts[context][byte] += 1
    texts = [
        None,
        "Xxxxxxxxxxxx É\t\x01a",
        prose(999, 200),
        prose(1, 120, "de"),
        TRAINING_TEXTS[3],
    ]
    actual = collect_by_id(
        score_texts(documents(spark, list(enumerate(texts))), *learned)
    )
    for doc_id, text in enumerate(texts):
        expected = -math.log10(2) * reference_code_length(
            text, next_byte_counts, learned[0].mixer
        )
        assert actual[doc_id].score == pytest.approx(expected, rel=1e-4)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize("max_lexicon_bytes", [1, 2000, 10**6])
def test_baseline_matches_reference_unigram_counts(spark, learned, max_lexicon_bytes):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [None, "", "É é\tTH\x0bend " + "x" * 99, prose(999, 500), prose(1, 9, "de")]
    docs_df = documents(spark, list(enumerate(texts)))
    scores_df = score_texts(docs_df, *learned, max_lexicon_bytes=max_lexicon_bytes)
    actual = collect_by_id(
        scores_df.select("doc_id", "n_tokens", "n_known", "base_score")
    )
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        score = sum(math.log10((counts[token] + 0.5) / total) for token in doc_tokens)
        n_known = sum(token in counts for token in doc_tokens)
        assert actual[doc_id][1:] == (
            len(doc_tokens),
            n_known,
            pytest.approx(score, rel=1e-12),
        )


def test_next_byte_probabilities_sum_to_one(learned, monkeypatch):
    def mask_all_but_last_byte(blocks, indices, original_getitem=Blocks.__getitem__):
        events, is_text = original_getitem(blocks, indices)
        return events, is_text & (np.arange(contexts.BLOCK_SIZE) == 10)

    monkeypatch.setattr(Blocks, "__getitem__", mask_all_but_last_byte)
    monkeypatch.setattr(contexts, "_single_spaced", bytes)
    texts = [b"thing oner" + bytes([last_byte]) for last_byte in range(256)]
    bits = (
        learned[0]
        .mixer.score(texts, compute_log_odds_in_memory(learned[0]))
        .field("bits")
        .to_numpy()
    )
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_prose_scores_higher_than_noise(spark, learned):
    fluent = prose(1000, 400)
    shuffled = "".join(random.Random(1).sample(fluent, len(fluent)))
    texts = [
        fluent,
        shuffled,
        prose(1, 400, "de"),
        f" {fluent.upper()}\n",
        None,
        "",
        prose(7, 60_000),
    ]
    rows = [*enumerate(texts), (None, fluent), (None, fluent)]
    scores = score_texts(documents(spark, rows), *learned).collect()
    by_id = {row.doc_id: row for row in scores}
    assert len(scores) == len(rows)
    assert (
        by_id[0].bits_per_byte < 2.2 and min(by_id[n].bits_per_byte for n in (1, 2)) > 5
    )
    assert by_id[0].score == pytest.approx(by_id[3].score) == by_id[None].score
    assert by_id[4][1:] == by_id[5][1:] and by_id[4].n_bytes == 1 and by_id[4].score < 0
    assert by_id[6].n_bytes == len(texts[6]) + 1 and by_id[6].bits_per_byte < 2.2
    assert by_id[0].score == pytest.approx(
        -by_id[0].bits_per_byte * by_id[0].n_bytes / math.log2(10)
    )


def test_mixer_adapts_within_a_text(learned):
    french_text = prose(1, 40, "fr")
    texts = [french_text.encode(), f"{french_text} ".encode() * 50]
    single, repeated = (
        learned[0]
        .mixer.score(texts, compute_log_odds_in_memory(learned[0]))
        .to_pylist()
    )
    assert (
        repeated["bits"] / repeated["n_bytes"]
        < 0.9 * single["bits"] / single["n_bytes"]
    )


def test_common_events_skip_most_lookups_without_changing_scores(spark):
    model = fit_language_model(documents(spark, list(enumerate(TRAINING_TEXTS))))
    common_odds = model.counts.frequent().event_odds(
        model.common_events, model.mixer.settings
    )
    log_odds = compute_log_odds_in_memory(model)
    lookup_sizes = []

    def log_odds_spy(cells):
        lookup_sizes.append(cells.shape[1])
        return log_odds(cells)

    texts = [
        text.encode()
        for text in (*TRAINING_TEXTS[:9], prose(999, 150), prose(1, 9, "de"))
    ]
    assert model.mixer.score(texts, log_odds_spy, common_odds) == model.mixer.score(
        texts, log_odds
    )
    assert 0 < sum(lookup_sizes) < 0.1 * sum(map(len, texts))
    events, rare_events = (
        np.concatenate(list(Blocks(texts).events(100, table)))
        for table in (None, common_odds.table)
    )
    assert (
        rare_events.tolist() == events[~np.isin(events, model.common_events)].tolist()
    )


def test_scores_text_with_only_common_events(spark):
    docs_df = documents(spark, [(0, "a word"), (1, "a word")])
    model = fit_language_model(docs_df)
    bits = model.mixer.score([b"a word"], compute_log_odds_in_memory(model))[0][
        "bits"
    ].as_py()
    scores = score_texts(docs_df, model, build_vocabulary(docs_df)).collect()
    assert [row.bits_per_byte for row in scores] == [bits / 7] * 2


def test_selects_most_frequent_event_per_slot(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "_SHARD_KEYS", 500)
    events = context_counts.count_events(
        documents(spark, list(enumerate(TRAINING_TEXTS))).select("text")
    )
    keys, counts = counted(events.runs.toArrow())
    by_slot = {}
    for _, key in sorted(zip((-counts).tolist(), keys.tolist())):
        by_slot.setdefault(key >> 59, key)
    expected = context_counts.decode_event_keys(np.uint64(sorted(by_slot.values())))
    assert (
        context_counts.most_frequent_event_per_slot(events, bits=5).tolist()
        == expected.tolist()
    )


def test_batched_scores_match_individual_scores(learned):
    texts = [prose(n, n % 150, ("en", "de")[n % 2]).encode() for n in range(400)]
    mixer = learned[0].mixer
    log_odds = compute_log_odds_in_memory(learned[0])
    batched_bits = mixer.score(texts, log_odds).field("bits").to_pylist()
    individual_bits = [
        mixer.score([text], log_odds)[0]["bits"].as_py() for text in texts[::13]
    ]
    assert batched_bits[::13] == pytest.approx(individual_bits, rel=1e-6)


def test_context_counts_do_not_collide(spark):
    # Use random text so that nearly every long context is rare.
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=2000)) for _ in range(10)]
    settings = ContextSettings(orders=(5,), slot_bits=6)
    model = fit_language_model(documents(spark, list(enumerate(texts))), settings)

    def iter_context_bit_pairs(text):
        padded = "\n" * 5 + text + "\n"
        for pos in range(len(text) + 1):
            byte = f"{ord(padded[pos + 5]):08b}"
            yield from ((padded[pos : pos + 5] + byte[:n], byte[n]) for n in range(8))

    counts = Counter(pair for text in texts for pair in iter_context_bit_pairs(text))

    def quantize_log_odds(context):
        zeros = counts[context, "0"]
        ones = counts[context, "1"]
        return round(12 * math.log((ones + 0.1) / (zeros + 0.1))) or int(
            zeros + ones > 0
        )

    query_text = texts[0][:200] + "qrstuvwxyz" * 5 + "abcde"
    cells = settings.cells(Blocks([query_text.encode()])[:][0])
    actual = compute_log_odds_in_memory(model)(cells[0]).view(np.int8).ravel().tolist()
    assert actual == [
        quantize_log_odds(context) for context, _ in iter_context_bit_pairs(query_text)
    ]


def test_scores_are_independent_of_broadcast_size_sharding_and_partitioning(
    spark, learned, monkeypatch
):
    monkeypatch.setattr(context_counts, "_SHARD_KEYS", 500)
    train_df = documents(spark, list(enumerate(TRAINING_TEXTS))).repartition(3)
    small_broadcast_model = fit_language_model(train_df, ContextSettings(slot_bits=1))
    docs_df = documents(
        spark, [(0, prose(1000, 400)), (1, prose(1, 99, "de")), (2, TRAINING_TEXTS[0])]
    )
    expected = collect_by_id(score_texts(docs_df, *learned))
    actual = collect_by_id(score_texts(docs_df, small_broadcast_model, learned[1]))
    assert all(actual[n].score == pytest.approx(expected[n].score) for n in range(3))


def test_mixer_training_on_few_long_texts_is_weighted_by_byte_count(spark, monkeypatch):
    texts = [prose(0, 3000), prose(1, 9000, "de")]
    events = Tally.merged(
        context_counts.iter_event_tallies([text.encode() for text in texts])
    )
    monkeypatch.setattr(lm_scoring, "_PIECE_EVENTS", len(events.keys) // 2)
    model = fit_language_model(
        documents(spark, list(enumerate(texts))), CONTEXT_SETTINGS
    )
    assert np.ptp(model.mixer.weights) > 0.1 and model.mixer.corrections.any()

    partitioned_runs = split_on_value_change(
        lm_scoring._partition_events(*events, n_pieces=3), "shard"
    )
    partitions = [Tally.merged([counted(runs)]) for runs in partitioned_runs]
    mixers = [ContextMixer.untaught(CONTEXT_SETTINGS) for _ in partitions]
    for mixer, (keys, counts) in zip(mixers, partitions):
        mixer.learn(
            context_counts.decode_event_keys(keys),
            counts,
            compute_log_odds_in_memory(model, leave_out=True),
        )
    n_bytes = [partition.counts.sum() for partition in partitions]
    assert sum(n_bytes) == sum(len(text.encode()) + 1 for text in texts)
    for attr in ("weights", "corrections"):
        expected = np.average(
            [getattr(m, attr) for m in mixers], axis=0, weights=n_bytes
        )
        assert getattr(model.mixer, attr) == pytest.approx(expected, abs=1e-5)


def test_lookup_requests_scale_with_input_chunks_not_shards():
    cells = np.sort(np.random.default_rng(0).integers(0, 2**64, 500, np.uint64))
    for n_chunks, n_shards in [(1, 1), (10, 10**4), (100, 10**9)]:
        requested_cells = pa.concat_arrays([pack_slices(cells, [0])] * n_chunks)
        chunks = pa.record_batch({"piece": range(n_chunks), "asked": requested_cells})
        batches = list(context_counts._build_lookup_requests([chunks], n_shards))
        assert len(batches) == n_chunks and max(map(len, batches)) <= min(
            n_shards, len(cells)
        )


def test_scoring_does_not_shuffle_texts_or_modify_session(spark, learned):
    def get_session_state():
        return spark.conf.getAll, spark.catalog.listTables()

    initial_state = get_session_state()
    docs_df = documents(spark, [(0, prose(0))])
    operators = get_plan_operators(spark, lambda: [score_texts(docs_df, *learned)])
    cogroup = next(op for op in operators if op.name == "FlatMapCoGroupsInArrow")
    assert (
        not list(cogroup.inputs[0].nearest_exchanges())
        and get_session_state() == initial_state
    )


def test_empty_tables(spark, learned):
    empty_df = documents(spark, [])
    assert score_texts(empty_df, *learned).collect() == []
    untrained = fit_language_model(empty_df, CONTEXT_SETTINGS), build_vocabulary(
        empty_df
    )
    actual = score_texts(documents(spark, [(1, "some text")]), *untrained).first()
    assert (actual.n_known, actual.train_tokens, actual.base_score) == (0, 0, 0)
    assert actual.bits_per_byte == pytest.approx(8)
