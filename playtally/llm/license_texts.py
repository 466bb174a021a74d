"""Reference texts of common licenses and the short notices that refer to them."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Ordered from lowest to highest precedence (strictest last). "All rights reserved" ranks lowest
# because it often appears alongside a license that grants those rights.
CATEGORIES = ("reserved", "public_domain", "permissive", "copyleft", "restricted")

# Published license texts and standard file headers.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-3.0": _GPL_HEADER,
    "MPL-2.0": _MPL_HEADER,
}

# Licenses too long to embed, stored as the first word, word count and SHA-256 of the canonicalized
# published text. Additional rows for a license cover its terms without the "how to apply" appendix,
# and either variant with its line breaks removed.
_LONG_LICENSE_DIGESTS = """
Apache-2.0 apache   1588 f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2
Apache-2.0 apache   1592 52234e398046915c2ba511982172e5da307a488270e386615dbb731121560b44
Apache-2.0 apache   1417 24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe
Apache-2.0 apache   1421 27c2d8b8d11a32f49de51af9c2d262e21161e59373134aff946853a8f6e1a2b6
CC0-1.0    creative 1084 558bc419b6ea55502c76e80409749c0e8663e2af655c91e4c43aea33c7fa3cb7
CC0-1.0    creative 1085 c236497651de1b96f7787f3cb8cbbb5c7b680e835d34ce31be1edbc203c928c2
GPL-2.0    gnu      2948 5f847c42610ee408c76f77bb355c83a7306fbef8058664f1526f4830cc55b945
GPL-2.0    gnu      2932 d34ecf1ff22b9c5e384b9b16f5696db9e8197f2b3a54eb4cc661a5c3da170c11
GPL-2.0    gnu      2483 7314c07a2d29e5446bcf514fee47b5f438deff8b1eed122fa2ee257c02b47bb7
GPL-2.0    gnu      2478 db4da2664e403631d2667b14d78f936b49c932ed6d5fc7f230dadff70fb87432
GPL-3.0    gnu      5645 e1dc883ea55cbad5b93cef5422fc4ee31b87cc0428fbc9f695dcee1cbf2ad871
GPL-3.0    gnu      5652 a97299ed020a5cbe7d82c5e7f72a218a8fb255fe9312cdd090da949a9a36b480
GPL-3.0    gnu      5208 ed80ab93321504186132c0e70b8a132fe7306087267b12be4d70d18644fcaf6e
GPL-3.0    gnu      5215 661d7bf9aebfbef89c4e255a054dca4dafd242925c38fb4c0a742a1ce38564d7
LGPL-2.1   gnu      4374 d525e32915d34fb9c2f91b27ec62dae5497be16e6959d0219d1f2f0b299aea10
LGPL-2.1   gnu      4377 8fcd334fdb8aa07124cd947a555ff1070895e7e7297e64936ed18b7ad395042f
LGPL-2.1   gnu      4038 34f34837222465197b3062acf9b54cf1984271d572f7e90430d51a9f78fca99b
LGPL-2.1   gnu      4041 9b93608d2e243a09ccc7409d54942af1079a7a9255963ebe1c7de3e5cad1370b
LGPL-3.0   gnu      1215 d5543e546f075542e73106c8e9296023cff6cef72053ef0c60c7fecc67a0ed9b
LGPL-3.0   gnu      1217 5b349a2410ccfca9545229630b20211492a4fcab7b0cf96060a7312a50f1781d
MPL-2.0    mozilla  2403 7dab91487cd0d2bb95de69eab0b2fe72b530a6d1d79c6d7086290838c0cf8b81
MPL-2.0    mozilla  2411 58a38d8bebbec34d3617f574200b86dcd1460b884f799a82750c4042a176cf86
"""

# Maps each SPDX identifier to its (category, full name, version).
_LICENSES = {
    "CC0-1.0": ("public_domain", "Creative Commons Zero", "1.0"),
    "MIT": ("permissive", "MIT License", ""),
    "ISC": ("permissive", "ISC License", ""),
    "BSD-2-Clause": ("permissive", "Simplified BSD License", ""),
    "BSD-3-Clause": ("permissive", "New BSD License", ""),
    "Apache-2.0": ("permissive", "Apache License", "2.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution", "4.0"),
    "MPL-2.0": ("copyleft", "Mozilla Public License", "2.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License", "2.0"),
    "GPL-3.0": ("copyleft", "GNU General Public License", "3.0"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License", "3.0"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License", "3.0"),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike", "4.0"),
    "CC-BY-NC-4.0": ("restricted", "Creative Commons Attribution-NonCommercial", "4.0"),
    "CC-BY-ND-4.0": ("restricted", "Creative Commons Attribution-NoDerivatives", "4.0"),
}
_SUBJECTS = ("", "This work is", "This software is", "This project is")
_VERBS = ("licensed", "released", "distributed")


class LicenseDigest(NamedTuple):
    """The digest and metadata needed to match one variant of a license text."""

    license: str
    category: str | None
    opening: str
    n_words: int
    digest: bytes


def long_license_digests() -> list[LicenseDigest]:
    """Return precomputed digests of the full Apache, CC0, GNU and Mozilla license texts."""
    return [
        LicenseDigest(
            spdx_id,
            _LICENSES[spdx_id][0],
            first_word,
            int(n_words),
            bytes.fromhex(digest),
        )
        for spdx_id, first_word, n_words, digest in map(
            str.split, _LONG_LICENSE_DIGESTS.strip().splitlines()
        )
    ]


def _generate_license_variants(spdx_id: str, name: str, version: str) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {spdx_id}"
    if "GPL" in spdx_id:
        yield from (
            f"SPDX-License-Identifier: {spdx_id}-{suffix}"
            for suffix in ("only", "or-later")
        )
    if spdx_id in FULL_TEXTS:
        yield FULL_TEXTS[spdx_id]
    aliases = {spdx_id, f"the {spdx_id} License", f"the {name} {version}"}
    if version:
        aliases |= {f"the {name}, version {number}" for number in (version, version[0])}
    if spdx_id.startswith("CC-"):
        aliases.add(f"a {name} {version} International License")
    for subject, verb, alias in product(_SUBJECTS, _VERBS, sorted(aliases)):
        yield f"{subject} {verb} under {alias}."


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row of ``license``, ``category`` and ``text`` per built-in license variant."""
    rows = [
        (spdx_id, category, text)
        for spdx_id, (category, name, version) in _LICENSES.items()
        for text in _generate_license_variants(spdx_id, name, version)
    ]
    rows.append(("All-Rights-Reserved", "reserved", "All rights reserved."))
    return spark.createDataFrame(rows, "license string, category string, text string")
