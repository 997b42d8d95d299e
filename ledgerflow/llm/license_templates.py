"""Text templates for common public licences and licence notices, keyed by SPDX identifier.

Words in braces distinguish a licence from similar ones, so a match must contain all of them.
"""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse or promote} products derived from this software without specific prior
written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, {provided} that the above copyright notice and this permission notice
appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
{2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = (
    "This is free and {unencumbered} software released into the {public domain}."
)

_GNU_LICENSES = {
    "GPL-2.0": ("{GNU General} Public License", "{2}"),
    "GPL-3.0": ("{GNU General} Public License", "{3}"),
    "LGPL-2.1": ("{GNU Lesser} General Public License", "{2.1}"),
    "LGPL-3.0": ("{GNU Lesser} General Public License", "{3}"),
    "AGPL-3.0": ("{GNU Affero} General Public License", "{3}"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENSE_NAME_TEMPLATES = [
    ("MIT", "the {MIT} License"),
    ("ISC", "the {ISC} License"),
    ("Apache-2.0", "the {Apache} License, Version {2.0}"),
    ("BSD-2-Clause", "the {BSD 2}-Clause License"),
    ("BSD-3-Clause", "the {BSD 3}-Clause License"),
    ("MPL-2.0", "the {Mozilla} Public License {2.0}"),
    ("CC0-1.0", "{CC0} 1.0"),
    *[
        (spdx_id, f"the {name}, version {version}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ],
    *[
        (f"CC-{code}-{version}", f"{{{name} {version}}}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ],
]

TEMPLATES = [
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT}"),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *[
        (
            spdx_id,
            "is free software: you can redistribute it and/or modify it under the terms of the"
            f" {name} as published by the Free Software Foundation, either version {version}",
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ],
    *[
        (spdx_id, f"{verb} under {name}")
        for spdx_id, name in _LICENSE_NAME_TEMPLATES
        for verb in ("Licensed", "Released")
    ],
]
