"""Text templates for detecting common licences: notices, titles, headers and short licence texts.

Keys are SPDX identifiers. Long licences are recognised by their title and their standard header.
"""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_notices(*names: str) -> list[str]:
    phrases = (
        "Licensed under the {}",
        "Released under the {}",
        "This work is licensed under {}",
    )
    return [phrase.format(name) for name in names for phrase in phrases]


def _build_gnu_notices(
    name: str, short_name: str, version: str, release_date: str
) -> list[str]:
    return [
        *_build_notices(
            f"GNU {name} License, version {version}", f"{short_name} v{version}"
        ),
        f"GNU {name} License Version {version}, {release_date}",
        f"""This program is free software; you can redistribute it and/or modify it under the terms
        of the GNU {name} License as published by the Free Software Foundation; either version
        {version} of the License, or (at your option) any later version.""",
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[str]:
    return _build_notices(
        f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License"
    )


_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_FOUNDATION_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements. See the NOTICE file distributed with this work for additional
information regarding copyright ownership. The ASF licenses this file to You under the Apache
License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at"""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission. """

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_LICENCE_TEXTS = {
    "Apache-2.0": [
        *_build_notices("Apache License, Version 2.0", "Apache 2.0 License"),
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_HEADER,
        _APACHE_FOUNDATION_HEADER,
    ],
    "MIT": [*_build_notices("MIT License"), _MIT_GRANT],
    "ISC": [*_build_notices("ISC License"), _ISC_GRANT],
    "BSD-2-Clause": [
        *_build_notices("BSD 2-Clause License"),
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        *_build_notices("BSD 3-Clause License"),
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "MPL-2.0": [
        *_build_notices("Mozilla Public License, Version 2.0"),
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ],
    "GPL-2.0": _build_gnu_notices("General Public", "GPL", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General Public", "GPL", "3", "29 June 2007"),
    "LGPL-2.1": _build_gnu_notices(
        "Lesser General Public", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_notices(
        "Lesser General Public", "LGPL", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_notices(
        "Affero General Public", "AGPL", "3", "19 November 2007"
    ),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": [*_build_notices("CC0 1.0"), "CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    **{
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in _LICENCE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: ["All rights reserved.", "Copyright (c) All rights reserved."],
}
