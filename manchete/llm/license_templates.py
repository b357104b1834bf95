"""Public reference texts used to detect common licenses, keyed by SPDX identifier."""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common short notices, with a placeholder for the license name.
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the {}",
    "This source code is licensed under the {} found in the LICENSE file in the root directory of this source tree.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
)

_LGPL_NAME = "GNU Lesser General Public License"

# Name variants of each license, as they appear in notices or in the license title.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3, 3 November 2008",),
    "GPL-1.0": (
        "GNU General Public License, version 1",
        "GNU General Public License Version 1, February 1989",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, Version 2, June 1991",),
    "LGPL-2.1": (
        f"{_LGPL_NAME}, version 2.1",
        f"{_LGPL_NAME} Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        f"{_LGPL_NAME}, version 3",
        f"{_LGPL_NAME} Version 3, 29 June 2007",
        "LGPLv3",
    ),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "Unlicense": ("Unlicense",),
}

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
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
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
You should have received a copy of the GNU {kind} Public License along with this program.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# The standard header for long licenses, or the license text itself for short ones.
STANDARD_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "ISC": _ISC,
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Unlicense": _UNLICENSE,
}

# (license ID, template text) pairs.
TEMPLATES = (
    *STANDARD_TEXTS.items(),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
    *(
        (license_id, notice.format(name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_FORMATS
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
    (RIGHTS_RESERVED, "Copyright (c) All rights reserved."),
)
