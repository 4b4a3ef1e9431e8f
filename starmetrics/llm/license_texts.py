"""Wordings by which texts state their license: short notices, file headers, titles and permission texts."""

from __future__ import annotations

_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = _BSD_2 + """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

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
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""


def _gnu(name: str, version: str) -> tuple[str, str, str]:
    """The notice, the file header and the title of a GNU license."""
    header = (f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
              f"Software Foundation; either version {version} of the License, or (at your option) any later version.")
    return f"This work is licensed under the GNU {name}, version {version}.", header, f"GNU {name} Version {version}"


def _creative_commons(short: str, long: str) -> tuple[str, str]:
    return f"Licensed under CC {short} 4.0.", f"Licensed under a Creative Commons {long} 4.0 International License."


#: Sentences, headers, titles and permission texts by SPDX license identifier.
WORDINGS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", _APACHE, "Apache License Version 2.0"),
    "MIT": ("Released under the MIT License.", _MIT),
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0"),
    "BSD-2-Clause": (_BSD_2 + _AS_IS, _BSD_2),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.", _BSD_3 + _AS_IS, _BSD_3),
    "ISC": (_ISC,),
    "Unlicense": (_UNLICENSE,),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
}

#: What people call a license besides its identifier.
SHORT_NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0"),
    "GPL-3.0": ("GPLv3", "GPL v3", "GPL 3.0"),
    "GPL-2.0": ("GPLv2", "GPL v2", "GPL 2.0"),
    "LGPL-3.0": ("LGPLv3", "LGPL v3"),
    "LGPL-2.1": ("LGPLv2.1", "LGPL v2.1"),
    "AGPL-3.0": ("AGPLv3", "AGPL v3"),
    "MPL-2.0": ("MPL 2.0", "MPLv2"),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
}


def _short_notices(license: str) -> list[str]:
    """'License: NAME' for each name, and 'licensed under NAME' where the name has a number and so can't be an organisation."""
    names = [license, *SHORT_NAMES.get(license, ())]
    return [f"License: {n}" for n in names] + [f"Licensed under {n}" for n in names if any(c.isdigit() for c in n)]


#: All wordings by SPDX license identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {name: (*texts, *_short_notices(name)) for name, texts in WORDINGS.items()}
