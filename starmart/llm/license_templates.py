"""Text templates for common licences and licence notices.

Words in double braces are required: a passage matches only if it contains all of them, regardless
of its overall coverage. Licences are keyed by SPDX identifier.
"""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a licence's text or notice."""

    license: str
    text: str


# Opening phrases of one-line notices.
_NOTICE_PREFIXES = (
    "This work is licensed under",
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the {{MIT License}}"],
    "ISC": ["the {{ISC License}}"],
    "Apache-2.0": [
        "the {{Apache}} License, Version {{2.0}}",
        "the {{Apache 2.0}} license",
    ],
    "BSD-2-Clause": ["the {{BSD 2-Clause}} License"],
    "BSD-3-Clause": ["the {{BSD 3-Clause}} License"],
    "MPL-2.0": ["the {{Mozilla Public License}}, version {{2.0}}"],
    "CC0-1.0": ["{{CC0}} 1.0"],
}

# GNU licences as (abbreviation, qualifier in the full name, versions).
_GNU_VARIANTS = (
    ("GPL", "", ("2", "3")),
    ("LGPL", "Lesser ", ("2.1", "3")),
    ("AGPL", "Affero ", ("3",)),
)

# Creative Commons licence conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_MIT = """
{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose {{with or without
fee}} is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
"""

_APACHE = """
Licensed under the {{Apache License}}, Version {{2.0}} (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_BSD = """
{{Redistribution and use in source and binary forms}}, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
{{endorse or promote}} products derived from this software without specific prior written
permission.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is {{free and unencumbered software}} released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""


def _mark_required(words: str) -> str:
    return "{{" + words + "}}"


def _build_common_templates() -> Iterator[Template]:
    yield Template("MIT", _MIT)
    yield Template("ISC", _ISC)
    yield Template("Apache-2.0", _APACHE)
    yield Template("BSD-2-Clause", _BSD)
    yield Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE)
    yield Template("MPL-2.0", _MOZILLA)
    yield Template("Unlicense", _UNLICENSE)
    yield Template("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}")

    names = dict(_LICENSE_NAMES)
    for abbrev, qualifier, versions in _GNU_VARIANTS:
        for version in versions:
            spdx_id = f"{abbrev}-{float(version)}"
            name, required_version = _mark_required(
                f"GNU {qualifier}General Public License"
            ), _mark_required(version)
            names[spdx_id] = [
                f"the {name}, version {required_version}",
                _mark_required(f"{abbrev}v{version}"),
            ]
            yield Template(
                spdx_id, _GNU_HEADER.format(name=name, version=required_version)
            )
    for abbrev, full_name in _CREATIVE_COMMONS.items():
        for version in ("2.0", "3.0", "4.0"):
            aliases = (
                f"CC {abbrev} {version}",
                f"Creative Commons {full_name} {version}",
            )
            names[f"CC-{abbrev}-{version}"] = list(map(_mark_required, aliases))

    for spdx_id, aliases in names.items():
        yield Template(spdx_id, _mark_required(f"SPDX-License-Identifier: {spdx_id}"))
        yield from (
            Template(spdx_id, f"{prefix} {name}")
            for prefix in _NOTICE_PREFIXES
            for name in aliases
        )


COMMON_LICENSES = tuple(_build_common_templates())
