"""Templates of common licences by SPDX identifier: titles, short notices, and the standard header or text.

Long licence texts are stored verbatim as files in ``full_licenses``.
"""

from importlib.resources import files
from itertools import product

# Identifiers for notices that do not themselves grant a licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SEE_LICENSE_FILE = "LicenseRef-See-License-File"

# Creative Commons licence conditions, with the spelling variants used across versions.
_CC_CONDITIONS = {
    "BY": ("Attribution", "Attribution", "Attribution"),
    "NC": ("NonCommercial", "NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
    "SA": ("ShareAlike", "ShareAlike", "Share Alike"),
}
_CC_LICENSE_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}


def load_full_texts() -> dict[str, tuple[str, ...]]:
    """Load the long licence texts, which are matched only against whole licence files."""
    license_files = sorted(
        (files(__package__) / "full_licenses").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".txt"): (file.read_text(encoding="utf-8"),)
        for file in license_files
    }


def _build_gnu_templates(
    short_name: str, name: str, version: str, date: str
) -> tuple[str, ...]:
    return (
        f"Licensed under the {short_name}v{version}.",
        f"Licensed under the GNU {short_name} v{version}.",
        f"Licensed under the GNU {name} License, version {version}.",
        f"GNU {name} License v{float(version)}",
        f"GNU {name} License Version {version}",
        f"GNU {name} License Version {version}, {date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        License as published by the Free Software Foundation, either version {version} of the License, or (at your
        option) any later version.""",
    )


def _build_cc_templates(code: str, version: str) -> tuple[str, ...]:
    names = dict.fromkeys(
        map(
            "-".join, zip(*(_CC_CONDITIONS[condition] for condition in code.split("-")))
        )
    )
    titles = [f"{name} {version} {_CC_VERSIONS[version]}" for name in names]
    return (
        f"Licensed under CC {code} {version}.",
        f"https://creativecommons.org/licenses/{code.lower()}/{version}/",
        *titles,
        *(
            f"This work is licensed under a Creative Commons {title} License."
            for title in titles
        ),
    )


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        """This source code is licensed under the MIT license found in the LICENSE file in the root directory of this
        source tree.""",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. The Software is provided "as is", without warranty of any kind, express or implied, including but not
        limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
        shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action
        of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other
        dealings in the Software.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "Zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
        to the following restrictions:""",
    ),
    "PSF-2.0": (
        "Python Software Foundation License Version 2",
        """This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual or Organization
        ("Licensee") accessing and otherwise using this software ("Python") in source or binary form and its associated
        documentation.""",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "EPL-1.0": ("Eclipse Public License - v 1.0",),
    "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "CDDL-1.0": ("Common Development and Distribution License (CDDL) Version 1.0",),
    "CDDL-1.1": ("Common Development and Distribution License (CDDL) Version 1.1",),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.mozilla.org/MPL/""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "GPL-1.0": _build_gnu_templates("GPL", "General Public", "1", "February 1989"),
    "GPL-2.0": _build_gnu_templates("GPL", "General Public", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("GPL", "General Public", "3", "29 June 2007"),
    "LGPL-2.0": _build_gnu_templates(
        "LGPL", "Library General Public", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "LGPL", "Lesser General Public", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "LGPL", "Lesser General Public", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_templates(
        "AGPL", "Affero General Public", "3", "19 November 2007"
    ),
    **{
        f"CC-{code}-{version}": _build_cc_templates(code, version)
        for code, version in product(_CC_LICENSE_CODES, _CC_VERSIONS)
    },
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    SEE_LICENSE_FILE: (
        "See the LICENSE file for details.",
        "See License.txt in the project root for license information.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        """This source code is licensed under the license found in the LICENSE file in the root directory of this source
        tree.""",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
