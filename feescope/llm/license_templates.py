"""Text templates for common licenses and license notices, labeled by SPDX identifier."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Template(NamedTuple):
    license: str
    category: str
    text: str


# SPDX identifier -> (category, *aliases used in license notices).
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "Creative Commons CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "ISC": ("permissive", "the ISC License"),
    "MIT": ("permissive", "the MIT License"),
    "Zlib": ("permissive", "the zlib License"),
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    "EPL-2.0": ("copyleft", "the Eclipse Public License 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (
        "copyleft",
        "the GNU Lesser General Public License, version 3",
        "the LGPLv3",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
}

# Creative Commons variants as (abbreviation, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)
_LICENSES |= {
    f"CC-{abbreviation}-{version}": (
        category,
        f"CC {abbreviation} {version}",
        f"a Creative Commons {full_name} {version} {jurisdiction} License",
    )
    for abbreviation, full_name, category in _CREATIVE_COMMONS
    for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
}

# Common opening phrases of a license notice.
_NOTICES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any
    express or implied warranties, including, but not limited to, the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
    holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or services;
    loss of use, data, or profits; or business interruption) however caused and on any theory of
    liability, whether in contract, strict liability, or tort (including negligence or otherwise)
    arising in any way out of the use of this software, even if advised of the possibility of such
    damage."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. The software is provided "as is", without warranty of any
    kind, express or implied, including but not limited to the warranties of merchantability, fitness
    for a particular purpose and noninfringement. In no event shall the authors or copyright holders be
    liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the software or the use or other dealings in
    the software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:"""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
    copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

# Full license texts, plus excerpts that identify a license within a longer document.
_LICENSE_TEXTS = (
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("ISC", _ISC_GRANT),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITIONS}"),
    ("Zlib", _ZLIB_GRANT),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("LicenseRef-All-Rights-Reserved", "Alle Rechte vorbehalten."),
    ("LicenseRef-All-Rights-Reserved", "Todos los derechos reservados."),
    ("LicenseRef-All-Rights-Reserved", "Tous droits réservés."),
)

TEMPLATES = (
    *(
        Template(spdx_id, _LICENSES[spdx_id][0], text)
        for spdx_id, text in _LICENSE_TEXTS
    ),
    *(
        Template(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, (category, *_) in _LICENSES.items()
    ),
    *(
        Template(spdx_id, category, f"{notice} {alias}")
        for spdx_id, (category, *aliases) in _LICENSES.items()
        for alias in aliases
        for notice in _NOTICES
    ),
)
