"""Default templates for the licence scan: short phrases, standard notices and full texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text and its label. A phrase matches only if all its words appear consecutively."""

    label: str
    text: str
    is_phrase: bool = False


PHRASES = (
    Template("mit", "under the MIT license", is_phrase=True),
    Template("apache-2", "Apache License, Version 2", is_phrase=True),
    Template("cc-by-nc", "CC BY-NC", is_phrase=True),
)

# The grant or notice typically used to apply each licence to a file.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    Template("gpl", "licensed under the GNU General Public License"),
    Template(
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "agpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)

_NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in reversed(NOTICES)}

# Clause numbers are omitted so that both numbered and bulleted lists match.
_BSD_BINARY = """Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
    display the following acknowledgement: This product includes software developed by"""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

# Generate every header variant for each GNU licence, so only the licence name determines the label.
_GNU_HEADERS = tuple(
    Template(
        label,
        f"""This {work} is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} Public License as published by the Free Software Foundation, either
        version {version} of the License, or (at your option) any later version. This {work} is
        distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}
        Public License for more details. You should have received a copy of the GNU {name} Public
        License along with this {work}. If not, {source}.""",
    )
    for label, name, version in (
        ("gpl", "General", "2"),
        ("gpl", "General", "3"),
        ("lgpl", "Library General", "2"),
        ("lgpl", "Lesser General", "2.1"),
        ("lgpl", "Lesser General", "3"),
        ("agpl", "Affero General", "3"),
    )
    for work in ("program", "library")
    for source in (
        "see <https://www.gnu.org/licenses/>",
        """write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA
        02110-1301 USA""",
    )
)


def _extend_notice(label: str, suffix: str) -> Template:
    return Template(label, f"{_NOTICE_TEXT_BY_LABEL[label]} {suffix}")


# Full texts of short licences and standard headers. A full-text match covers more words than its
# opening notice, so it takes precedence.
FULL_TEXTS = (
    _extend_notice(
        "mit",
        """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
        ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    _extend_notice(
        "apache-2",
        """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ),
    _extend_notice("bsd", f"{_BSD_BINARY} {_BSD_DISCLAIMER}"),
    _extend_notice("bsd", f"{_BSD_BINARY} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    _extend_notice(
        "bsd", f"{_BSD_BINARY} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    _extend_notice(
        "isc",
        """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
        THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
        SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
        ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    _extend_notice("mpl-2", "http://mozilla.org/MPL/2.0/."),
    _extend_notice("mpl-2", "https://mozilla.org/MPL/2.0/."),
    _extend_notice(
        "unlicense",
        """either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the
        public domain. We make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under
        copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE. For more information, please refer to <https://unlicense.org/>""",
    ),
    *_GNU_HEADERS,
)

TEMPLATES = PHRASES + NOTICES + FULL_TEXTS
