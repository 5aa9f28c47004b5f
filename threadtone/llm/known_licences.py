"""Default reference data for licence scans: digests of long licences, texts of short ones, and licence notices."""

import json
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{condition}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

# Full licence text, or the first paragraph of the standard header, keyed by SPDX identifier.
_LICENCE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(condition=""),
    "BSD-3-Clause": _BSD.format(condition=_BSD_CONDITION),
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The ``canonical_sha256`` of each long licence's published text. A second digest, where present, covers only the terms,
# without the appendix on how to apply them.
_LICENCE_DIGESTS = {
    "Apache-2.0": [
        "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589",
        "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde",
    ],
    "Artistic-1.0-Perl": [
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2"
    ],
    "CC0-1.0": ["06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188"],
    "GFDL-1.2": ["238d8a4238c0d5fceec72b424ec50bf1b94883ff1e82869b6c356e63584161eb"],
    "GFDL-1.3": ["b37e4deb95e3a459601cd7eb2834673458ca66fa174f27ee006451fdd2975b59"],
    "GPL-1.0": [
        "fcfd3090ad3b04ab0fb3da30e803dac13a5ed31c9e88427cb034fc0d0d7db7d2",
        "cdd79d4a566c19c4b538ccadf1a1532b50b2537533603ca39cb60a4139d1a16b",
    ],
    "GPL-2.0": [
        "acd073567e2aaf1558818b07f0fd0f438dcdfd53abe8a7896b1d1bfd46c96356",
        "f8f0e4498ea41282ca0685f014d6ddd5f4365413f9c035e7f52d6c80dcf119e6",
    ],
    "GPL-3.0": [
        "517a44c16fe0e43b539d008225c5e9b0ec52b1e1ad1cdea1228ac27faf64e078",
        "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
    ],
    "LGPL-2.0": [
        "e9f28b9f5aeab49d4e7f6f50f0c531ba4ad585f6e9df2c7c3fc1824962c40850",
        "d992bf82a420f885f27216b278bc0e966714175a3f4394eda790313a8b2469b9",
    ],
    "LGPL-2.1": [
        "7ae9f976629c657db02f5a431fb0e44e9d931db27b23a112cb2d361489cd92f0",
        "86744f13e6b88dd88b308f402d51cb16f82842404975e71b917bea5444b7ff81",
    ],
    "LGPL-3.0": ["9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"],
    "MPL-1.1": ["6f7ea7f701edde861dd1ee8b8d3729ed51a19a7fdce0354fa753ce0bf1096c2c"],
    "MPL-2.0": ["5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200"],
}

# Aliases used for each licence in notices and titles, in addition to its SPDX identifier.
_LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

# Fragments that are combined into notices such as "This work is licensed under the ...".
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def _licence_text_variants(licence: str) -> list[str]:
    names = _LICENCE_NAMES.get(licence, [])
    notices = product(
        _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, [licence, *names]
    )
    titles = (
        ["", *names, *(f"The {name}" for name in names)]
        if licence in _LICENCE_TEXTS
        else []
    )
    texts = [f"{title}\n\n{_LICENCE_TEXTS[licence]}" for title in titles]
    return [f"SPDX-License-Identifier: {licence}", *map(" ".join, notices), *texts]


def _build_lookup_table(
    spark: SparkSession, column: str, values_by_licence: Mapping[str, Iterable[str]]
) -> DataFrame:
    rows = [
        {"licence": licence, column: value}
        for licence, values in values_by_licence.items()
        for value in values
    ]
    rows_array = F.from_json(
        F.lit(json.dumps(rows)), f"ARRAY<STRUCT<licence STRING, {column} STRING>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def known_licences(spark: SparkSession) -> DataFrame:
    """Return a ``licence`` and ``text`` row for each built-in text variant. Add rows to match other variants."""
    return _build_lookup_table(
        spark,
        "text",
        {
            licence: _licence_text_variants(licence)
            for licence in {**_LICENCE_TEXTS, **_LICENCE_NAMES}
        },
    )


def known_digests(spark: SparkSession) -> DataFrame:
    """Return a ``licence`` and ``canonical_sha256`` row for each full text of a long licence."""
    return _build_lookup_table(spark, "canonical_sha256", _LICENCE_DIGESTS)
