"""Text templates for detecting common licences, labelled with their SPDX identifiers.

Each template is a line, a paragraph or the full text of a licence or of its standard notice.
"""

# Creative Commons licences: condition codes mapped to full names, and versions mapped to edition names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_EDITIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# GNU licences: SPDX identifier -> (name, version, term for the work in the standard header).
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "program"),
    "GPL-2.0": ("GNU General Public License", "2", "program"),
    "GPL-3.0": ("GNU General Public License", "3", "program"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "library"),
}

# Licence names as they appear in notices.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    **{
        spdx: [f"the {name}, version {version}"]
        for spdx, (name, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {name} {version} {edition} License",
        ]
        for code, name in _CC_CONDITIONS.items()
        for version, edition in _CC_EDITIONS.items()
    },
}
_NOTICE_PREFIXES = ["Licensed under", "Released under", "This work is licensed under"]

# Paragraphs that identify a licence in its full text or in a file header.
_NOTICE_PARAGRAPHS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    *(
        (
            spdx,
            f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.",
        )
        for spdx, (name, version, work_type) in _GNU_LICENSES.items()
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_MIT_TERMS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    'of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING'
    " BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
    "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
    "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
    "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)

# Licences short enough to be included in full in a source file.
_FULL_TEXTS = [
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} 3. {dict(_NOTICE_PARAGRAPHS)['BSD-3-Clause']} {_BSD_DISCLAIMER}",
    ),
    ("ISC", f"{dict(_NOTICE_PARAGRAPHS)['ISC']} {_ISC_DISCLAIMER}"),
    ("MIT", f"{dict(_NOTICE_PARAGRAPHS)['MIT']} {_MIT_TERMS}"),
]

LICENSE_TEMPLATES = [
    *(
        (spdx, f"{prefix} {name}.")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *_NOTICE_PARAGRAPHS,
    *_FULL_TEXTS,
]

# Keywords that, along with the version digits, distinguish variants within a licence family.
VARIANT_KEYWORDS = [
    "affero",
    "lesser",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "noderivs",
    "sharealike",
]
