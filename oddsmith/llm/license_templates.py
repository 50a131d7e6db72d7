"""Templates for public licence texts and notices, labelled with their SPDX identifier where one exists."""

from collections.abc import Iterator
from itertools import chain, product, starmap
from typing import NamedTuple


class Template(NamedTuple):
    """A text to match. Each ``required`` phrase must appear contiguously, which distinguishes similar licences."""

    license: str
    kind: str
    text: str
    required: tuple[str, ...] = ()


# Full licence texts, without their copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Standard per-file headers for the longer licences.
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_OLD_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/
"""

# Names, versions and publication dates for the GNU and Creative Commons licence families.
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _notice_template(identifier: str, prefix: str, name: str) -> Template:
    return Template(identifier, "notice", f"{prefix} {name}", (name,))


def _title_template(identifier: str, title: str) -> Template:
    """Build a template that detects the full text of a long licence by its title."""
    return Template(identifier, "title", title, (title,))


def _gnu_templates(
    identifier: str, name: str, version: str, date: str
) -> Iterator[Template]:
    yield Template(
        identifier,
        "header",
        _GNU_HEADER.format(name=name, version=version),
        (name, f"version {version}"),
    )
    yield _notice_template(
        identifier, "Licensed under the", f"{name}, version {version}"
    )
    yield _title_template(identifier, f"{name} Version {version}, {date}")


def _creative_commons_templates(code: str, version: str) -> Iterator[Template]:
    name = (
        _CREATIVE_COMMONS_NAMES[code]
        if version == "4.0"
        else _CREATIVE_COMMONS_NAMES[code].replace("NoDerivatives", "NoDerivs")
    )
    yield _notice_template(
        f"CC-{code}-{version}", "Licensed under", f"CC {code} {version}"
    )
    yield _notice_template(
        f"CC-{code}-{version}", "Licensed under a", f"Creative Commons {name} {version}"
    )


_TEXT_TEMPLATES = (
    Template("MIT", "text", _MIT),
    Template("ISC", "text", _ISC),
    Template("BSD-2-Clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause",
        "text",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
        ("endorse",),
    ),
    Template("Apache-2.0", "header", _APACHE_HEADER, ("Apache",)),
    Template(
        "MPL-1.1",
        "header",
        _OLD_MOZILLA_HEADER,
        ("Mozilla Public License Version 1.1",),
    ),
    Template("MPL-2.0", "header", _MOZILLA_HEADER, ("Mozilla",)),
    _title_template("Apache-2.0", "Apache License Version 2.0, January 2004"),
    _title_template("MPL-1.1", "Mozilla Public License Version 1.1"),
    _title_template("MPL-2.0", "Mozilla Public License Version 2.0"),
    _title_template("CC0-1.0", "CC0 1.0 Universal"),
    _notice_template("MIT", "Released under the", "MIT License"),
    _notice_template("ISC", "Released under the", "ISC License"),
    _notice_template("BSD-2-Clause", "Released under the", "BSD 2-Clause License"),
    _notice_template("BSD-3-Clause", "Released under the", "BSD 3-Clause License"),
    _notice_template("Apache-2.0", "Licensed under the", "Apache License, Version 2.0"),
    _notice_template("MPL-1.1", "Licensed under the", "Mozilla Public License 1.1"),
    _notice_template("MPL-2.0", "Licensed under the", "Mozilla Public License 2.0"),
    *chain.from_iterable(starmap(_gnu_templates, _GNU_LICENSES)),
    *chain.from_iterable(
        starmap(
            _creative_commons_templates,
            product(_CREATIVE_COMMONS_NAMES, _CREATIVE_COMMONS_VERSIONS),
        )
    ),
    _notice_template("CC0-1.0", "Released under", "CC0 1.0"),
    _notice_template(
        "Unlicense",
        "This is free and",
        "unencumbered software released into the public domain",
    ),
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        Template(identifier, "tag", tag, (tag,))
        for identifier, tag in {
            t.license: f"SPDX-License-Identifier: {t.license}" for t in _TEXT_TEMPLATES
        }.items()
    ),
    _notice_template("All-Rights-Reserved", "", "All rights reserved"),
)
