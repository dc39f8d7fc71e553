"""Notice templates for detecting common licenses in text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, product
from typing import NamedTuple


class Notice(NamedTuple):
    """A template for a ``license``. Templates in the same ``family`` differ by a word or clause."""

    license: str
    family: str
    text: str


# Phrases and paragraphs from the published license texts and recommended headers, keyed by SPDX id.
_LICENSE_PHRASES = {
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "All-Rights-Reserved": (
        "All rights reserved",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
    ),
}

_MIT_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_CONDITIONS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
# Full licenses and standard headers, split into sections. Copies are often truncated, so each
# cumulative prefix becomes a template. The opening shared by all BSD licenses maps to generic BSD.
_FULL_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        _MIT_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS"),
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD": (f"{_LICENSE_PHRASES['BSD'][0]}: {_BSD_CONDITIONS}",),
    "BSD-2-Clause": (f"{_BSD_CONDITIONS} {_BSD_WARRANTY}",),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}", _BSD_WARRANTY),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
        "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means.",
        "In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs "
        "and successors. We intend this dedication to be an overt act of relinquishment in "
        "perpetuity of all present and future rights to this software under copyright law.",
        _MIT_WARRANTY.format("AUTHORS"),
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related "
        "and neighboring rights to this software to the public domain worldwide. This software is "
        "distributed without any warranty. You should have received a copy of the CC0 Public "
        "Domain Dedication along with this software.",
        "If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.",
    ),
}
_FAMILIES = {"BSD-2-Clause": "BSD-Clauses", "BSD-3-Clause": "BSD-Clauses"}

# GNU license ids, full names and versions. A header for a version not listed here would be
# misclassified as a modified header for another version.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
_PUBLISHED_BY_FSF = "published by the Free Software Foundation"
# Full names of the Creative Commons licenses, followed by the jurisdiction scope of each version.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def common_notices() -> list[Notice]:
    """Return templates for common software and content licenses and for "All rights reserved".

    Short phrases detect brief mentions. Full headers and paragraphs detect modified notices.
    """
    templates_by_license = {
        name: [*texts, *_cumulative_prefixes(_FULL_TEXTS.get(name, ()))]
        for name, texts in _LICENSE_PHRASES.items()
    }
    notices = [
        Notice(name, _FAMILIES.get(name, name), text)
        for name, texts in templates_by_license.items()
        for text in texts
    ]
    for short_name, name, versions in _GNU_LICENSES:
        build_headers = (
            _documentation_headers if short_name == "GFDL" else _software_headers
        )
        for version in versions:
            infixes = (
                "",
                f"as {_PUBLISHED_BY_FSF}, either",
                f"as {_PUBLISHED_BY_FSF},",
            )
            phrases = [f"{name} {infix} version {version}" for infix in infixes]
            for text in (*phrases, *build_headers(name, version)):
                notices.append(Notice(f"{short_name}-{float(version)}", "GNU", text))
    for short_name, name in _CREATIVE_COMMONS.items():
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
            title = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            header = (
                f"This work is licensed under the Creative Commons {title} {version} {scope} "
                "License. To view a copy of this license, visit "
                f"http://creativecommons.org/licenses/{short_name.lower()}/{version}/"
            )
            for text in (
                f"CC {short_name} {version}",
                f"Creative Commons {name} {version}",
                header,
            ):
                notices.append(Notice(f"CC-{short_name}-{version}", "CC", text))
    return notices


def _software_headers(name: str, version: str) -> Iterator[str]:
    """Yield GNU software header templates for the "or later" and "only" variants of a version.

    All licenses use the same wording, so that only the name and version distinguish them.
    """
    grants = (
        f"as {_PUBLISHED_BY_FSF}; either version {version} of the License, or (at your option) any later "
        "version",
        f"as {_PUBLISHED_BY_FSF}; version {version} of the License",
        f"version {version} as {_PUBLISHED_BY_FSF}",
    )
    for work_type, grant in product(("program", "library"), grants):
        paragraphs = (
            f"This {work_type} is free software; you can redistribute it and/or modify it under the "
            f"terms of the {name} {grant}.",
            f"This {work_type} is distributed in the hope that it will be useful, but WITHOUT ANY "
            "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
            f"PARTICULAR PURPOSE. See the {name} for more details.",
            f"You should have received a copy of the {name} along with this {work_type}.",
        )
        yield from _cumulative_prefixes(paragraphs)


def _documentation_headers(name: str, version: str) -> Iterator[str]:
    for version_suffix in ("or any later version", "as"):
        parts = (
            "Permission is granted to copy, distribute and/or modify this document under the terms "
            f"of the {name}, Version {version} {version_suffix} {_PUBLISHED_BY_FSF};",
            "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of "
            f'the license is included in the section entitled "{name}".',
        )
        yield from _cumulative_prefixes(parts)


def _cumulative_prefixes(parts: Iterable[str]) -> Iterator[str]:
    """Return the space-joined prefixes of ``parts``, from the first part up to the full text."""
    return accumulate(parts, "{} {}".format)
