"""The default license catalogue: full texts or standard headers, plus one-line notices."""

import re
from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = [
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
]

# The published text or standard header of each license, without the title and copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Names and versions of the GNU and Creative Commons license families.
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}
CC_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "non_commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non_commercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "non_commercial"),
}
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# A notice combines one of each of these subjects, verbs and articles, followed by a license name.
SUBJECTS = ("", "This work is", "This project is", "This software is", "Text is")
VERBS = ("licensed under", "released under", "distributed under", "available under")
ARTICLES = ("", "a", "the", "the terms of the")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (license_id, category, text) for every recognized text variant; ids are SPDX identifiers."""
    yield "LicenseRef-all-rights-reserved", "proprietary", "All rights reserved."
    for license_id, category, names, text in _iter_licenses():
        notices = map(" ".join, product(SUBJECTS, VERBS, ARTICLES, names))
        titles = [
            "",
            *names,
            *(f"The {name}" for name in names),
            *(f"The {name} ({license_id})" for name in names),
        ]
        # Numbered clauses appear both with and without blank lines between them.
        layouts = dict.fromkeys(
            [text, re.sub(r"\n+(?=\d\. )", "\n\n", text)] if text else []
        )
        full_texts = map("\n".join, product(titles, layouts))
        for variant in (
            f"SPDX-License-Identifier: {license_id}",
            *notices,
            *full_texts,
        ):
            yield license_id, category, variant


def _iter_licenses() -> Iterator[tuple[str, str, list[str], str | None]]:
    yield "MIT", "permissive", ["MIT License", "MIT"], MIT
    yield "ISC", "permissive", ["ISC License"], ISC.format(condition=ISC_CONDITION)
    yield "0BSD", "permissive", ["BSD Zero Clause License"], ISC.format(condition="")
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"], BSD.format(
        third_clause=""
    )
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"], BSD.format(
        third_clause=BSD_THIRD_CLAUSE
    )
    yield "Apache-2.0", "permissive", [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ], APACHE_HEADER
    yield "MPL-2.0", "copyleft", ["Mozilla Public License 2.0", "MPL 2.0"], MPL_HEADER
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"], None
    yield "Unlicense", "public_domain", ["Unlicense"], None
    for code, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{code} v{short_version}",
                f"{code} {version}",
            ]
            yield f"{code}-{version}", "copyleft", names, (
                GPL_HEADER.format(name=name) if short_version == "3" else None
            )
    for (code, (terms, category)), (version, edition) in product(
        CC_LICENSES.items(), CC_VERSIONS.items()
    ):
        full_name = f"Creative Commons {terms} {version}"
        names = [
            f"CC {code} {version}",
            f"{full_name} License",
            f"{full_name} {edition} License",
        ]
        yield f"CC-{code}-{version}", category, names, None
