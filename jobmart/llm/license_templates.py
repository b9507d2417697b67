"""Default license notices and license texts used by the scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference ``text`` that identifies ``license``, which is an SPDX identifier where one exists.

    Related licenses differ by only a word or two, so a match must contain ``key_phrase`` verbatim.
    If ``yields`` is set, the template is a fallback that applies only when no other template matches the document.
    """

    license: str
    category: str
    text: str
    key_phrase: str = ""
    yields: bool = False


# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each Creative Commons license code to its category and full names (current and legacy).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (
        "restricted",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}

# Maps each license ID to its category and the names used for it in license notices.
_LICENSE_NAMES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "the CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "GFDL-1.2": ("copyleft", "the GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, Version 1.3"),
    "MPL-1.1": ("copyleft", "the Mozilla Public License, Version 1.1"),
    "MPL-2.0": (
        "copyleft",
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-1.0": ("copyleft", "the GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
    ),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    **{
        f"CC-{code}-{version}": (
            category,
            f"CC {code} {version}",
            *(
                f"{article} Creative Commons {name} {version}"
                for name in names
                for article in ("a", "the")
            ),
        )
        for code, (category, *names) in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

# Full texts of long licenses are detected by their headings.
_HEADINGS = {
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    **{
        f"CC-{code}-4.0": f"Creative Commons {name} 4.0 International Public License"
        for code, (_, name, *_) in _CREATIVE_COMMONS.items()
    },
}

# Standard text of short licenses and source file headers.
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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_LICENSE_TEXTS = (
    ("MIT", _MIT),
    ("MIT", _MIT.split("\n\n")[0]),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    ("LGPL-2.0", _GNU_HEADER.format("the GNU Library General Public License", "2")),
    ("LGPL-2.1", _GNU_HEADER.format("the GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("the GNU Lesser General Public License", "3")),
    ("GPL-1.0", _GNU_HEADER.format("the GNU General Public License", "1")),
    ("GPL-2.0", _GNU_HEADER.format("the GNU General Public License", "2")),
    ("GPL-3.0", _GNU_HEADER.format("the GNU General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("the GNU Affero General Public License", "3")),
)

_EXACT_MATCH_TEXTS = (
    *_HEADINGS.items(),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
)

TEMPLATES = (
    *(
        LicenseTemplate(license_id, category, f"{prefix} {name}", key_phrase=name)
        for license_id, (category, *names) in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            license_id, _LICENSE_NAMES[license_id][0], text, key_phrase=text
        )
        for license_id, text in _EXACT_MATCH_TEXTS
    ),
    *(
        LicenseTemplate(license_id, _LICENSE_NAMES[license_id][0], text)
        for license_id, text in _LICENSE_TEXTS
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    # Fallback only, because this phrase usually also appears in the copyright line above a license grant.
    LicenseTemplate(
        "All-Rights-Reserved", "proprietary", "All rights reserved.", yields=True
    ),
)
