"""Templates for detecting common licences: standard notices, licence texts and short declarations.

Licences are keyed by SPDX identifier. Those too long to include here are detected by their titles and notices; pass
full texts to ``scan_licenses`` to match a whole file against them.
"""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its licence family, followed by the names used to declare it.
LICENSES = {
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    "Zlib": ("permissive", "zlib License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "MPL-2.0": ("weak_copyleft", "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("weak_copyleft", "Eclipse Public License 2.0"),
    "LGPL-2.1": (
        "weak_copyleft",
        "GNU Lesser General Public License, Version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": (
        "weak_copyleft",
        "GNU Lesser General Public License, Version 3",
        "LGPLv3",
    ),
    "GPL-2.0": ("copyleft", "GNU General Public License, Version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, Version 3", "GPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, Version 3", "AGPLv3"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal Public Domain Dedication"),
    "Unlicense": ("public_domain", "Unlicense"),
}
LICENSE_FAMILIES = {name: family for name, (family, *_) in LICENSES.items()} | {
    ALL_RIGHTS_RESERVED: "restricted"
}

# Templates for one-line licence declarations, by name and by identifier.
NAME_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
)
SPDX_TEMPLATE = "SPDX-License-Identifier: {}"
IDENTIFIER_TEMPLATES = (SPDX_TEMPLATE, "License: {}", "Licensed under {}")

# Standard notices and texts, as published by the licence stewards.
_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD.format(third=""),
    "BSD-3-Clause": _BSD.format(third=_BSD_THIRD_CLAUSE),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at""",
    "LGPL-2.1": _GNU_NOTICE.format(
        work="library", name="Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_NOTICE.format(
        work="program", name="Lesser General Public License", version="3"
    ),
    "GPL-2.0": _GNU_NOTICE.format(
        work="program", name="General Public License", version="2"
    ),
    "GPL-3.0": _GNU_NOTICE.format(
        work="program", name="General Public License", version="3"
    ),
    "AGPL-3.0": _GNU_NOTICE.format(
        work="program", name="Affero General Public License", version="3"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, family, text)`` for every built-in licence template."""
    for identifier, (family, *names) in LICENSES.items():
        yield from (
            (identifier, family, template.format(name))
            for template in NAME_TEMPLATES
            for name in names
        )
        yield from (
            (identifier, family, template.format(identifier))
            for template in IDENTIFIER_TEMPLATES
        )
    yield from (
        (identifier, LICENSE_FAMILIES[identifier], text)
        for identifier, text in LICENSE_TEXTS.items()
    )
