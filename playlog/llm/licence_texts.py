"""Reference data for the built-in licence catalogue: names, notices and texts."""

# Maps equivalent spellings in licence texts to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Alternative licence names used in notices and titles, keyed by SPDX identifier.
LICENCE_ALIASES = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "Modified BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["Expat", "MIT License (MIT)"],
    "Unlicense": [],
    "Zlib": [],
}

# Full name and major versions of each versioned licence, keyed by short name.
VERSIONED_LICENCES = {
    "AGPL": ("GNU Affero General Public License", [3]),
    "Apache": ("Apache License", [2]),
    "EPL": ("Eclipse Public License", [1, 2]),
    "GPL": ("GNU General Public License", [2, 3]),
    "LGPL": ("GNU Lesser General Public License", [3]),
    "MPL": ("Mozilla Public License", [2]),
}

# The Creative Commons attribution licences and their versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# One-sentence notices follow the template "<subject> <verb> under <article> <licence name>".
NOTICE_SUBJECTS = [
    "",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
    "Text is",
]
NOTICE_VERBS = ["available", "distributed", "licensed", "released"]
NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]

_NO_WARRANTY_ISC = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_GRANT_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

_CONDITIONS_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_NO_ENDORSEMENT_BSD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_NO_WARRANTY_BSD = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# The full text of each short licence, and the standard header of the long ones.
LICENCE_TEXTS = {
    "0BSD": f"{_GRANT_ISC}.\n{_NO_WARRANTY_ISC}",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "BSD-2-Clause": _CONDITIONS_BSD + _NO_WARRANTY_BSD,
    "BSD-3-Clause": _CONDITIONS_BSD + _NO_ENDORSEMENT_BSD + _NO_WARRANTY_BSD,
    "GPL-3.0-or-later": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
""",
    "ISC": f"""{_GRANT_ISC}, provided that the above copyright notice and this permission notice
appear in all copies.
{_NO_WARRANTY_ISC}""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
""",
}

# Precomputed canonical digests of the long licences: the full text first, then the terms alone if
# the licence ends with instructions for applying it. They depend on SPELLING_VARIANTS and the
# canonicalization rules.
DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ],
    "Artistic-1.0-Perl": [
        "072bf4c90ccc93c1f11a7e3286c57d8cf392ea99942ddb3816c299cfebbc6100"
    ],
    "CC0-1.0": ["b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"],
    "GFDL-1.2": ["3d074c6c8e2f369d3f76adca4b955ded488a039b8448ffbd9778b39fc723eab7"],
    "GFDL-1.3": ["9c5a14797ad700db9a0dcd430a89033e09dc625543647c65871614f970a2a8d3"],
    "GPL-1.0": [
        "995b42dfa1e62becb0dc9a8aa2ce3c17f5d2f52ada70f3596f0d630bede83466",
        "c68fc9ba69cfe5f2fbbe750dff1e44f42a959bb9ba9cc02029d1d93cb260f317",
    ],
    "GPL-2.0": [
        "f162144200ab310a8a1a7f50c11c2a8c36f1044ad175677ca81b5ac41dee92bc",
        "2a11f3c702bf3c671da9265de1409820da83b9d75424efe64a27cf55b5a23cc2",
    ],
    "GPL-3.0": [
        "b1cc2b79e1d4dbf5e2c8778ef53cf4789a0b761799bcc508b4100d80615c43db",
        "526a01de97784f2b49c167dfefbec19a7f2ee390c39ec90e226afb0de5c369d0",
    ],
    "LGPL-2.0": [
        "ca620048f9000d75508c5feb3c50c2f78c56b26951b985a9b35c7eaf311693ac",
        "d8cff56dd89207baf11140eb411994d37fa8b78d3d80297eb71d8da8b7e867bc",
    ],
    "LGPL-2.1": [
        "071adf8c00b03cde5a7b85197bdf2f62da1c5171bb3ccf7876a08d1de08bcf9f",
        "f1a17f49391f81a345d7b732a3fd42883522eabdf4d27701a0baf4ff968cda76",
    ],
    "LGPL-3.0": ["b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59"],
    "MPL-1.1": ["c202efd34f0ebad544d7f6488dd4d2419fb80f218fc3004e2f80f2976442138c"],
    "MPL-2.0": ["e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363"],
}
