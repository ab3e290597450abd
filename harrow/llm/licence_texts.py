"""Texts by which licences are granted or named. Sentences and rules are derived from them."""

#: Licence texts and notices, by SPDX identifier. An identifier may have several texts.
TEXTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "BSD-3-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    ),
    (
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions:""",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "EPL-2.0",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at""",
    ),
    (
        "EPL-1.0",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
        which accompanies this distribution, and is available at""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
        to this software to the public domain worldwide.""",
    ),
]

#: The GNU licences: identifier, name and versions.
GNU = [
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("AGPL", "Affero General Public License", ("3.0",)),
]

# The notices begin after "This program is free software:", as that sentence names the program or library.
# Commas stand where some notices have semicolons: a known sentence is found across the ends of shorter ones.
for _kind, _name, _versions in GNU:
    for _version in _versions:
        for _number in dict.fromkeys((_version, _version.removesuffix(".0"))):
            _grant = f"You can redistribute it and/or modify it under the terms of the GNU {_name}"
            _by = "as published by the Free Software Foundation"
            _later = f"either version {_number} of the License, or (at your option) any later version."
            TEXTS += [
                (f"{_kind}-{_version}-or-later", f"{_grant} {_by}, {_later}"),
                (f"{_kind}-{_version}-only", f"{_grant} {_by}, version {_number} of the License."),
                (f"{_kind}-{_version}-only", f"{_grant}, version {_number}, {_by}."),
                (f"{_kind}-{_version}-only", f"{_grant}, version {_number} only, {_by}."),
                (
                    f"{_kind}-{_version}-only",
                    f"{_grant}, version {_number}, {_by}.".replace("the terms of", "the terms and conditions of"),
                ),
            ]

#: Names that licences are given in one-line declarations, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
}

for _kind, _name, _versions in GNU:
    for _version in _versions:
        _short = _version.removesuffix(".0")
        NAMES[f"{_kind}-{_version}-only"] = [
            *(f"GNU {_name}{v}{n}" for v in (", version ", " v") for n in dict.fromkeys((_short, _version))),
            *(f"{_kind}{v}{_short}" for v in ("v", " v", " ")),
            *(f"GNU {_kind}{v}{_short}" for v in ("v", " v", " ")),
        ]
        NAMES[f"{_kind}-{_version}-or-later"] = [
            *(f"GNU {_name}, version {_short}{later}" for later in (" or later", " or any later version")),
            f"{_kind}v{_short} or later",
        ]

#: The parts of Creative Commons licences: identifier and full name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

for _kind, _name in CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _area = {"4.0": " International", "3.0": " Unported"}.get(_version, " Generic")
        _full = [_name, _name.replace("NoDerivatives", "NoDerivs")] if "ND" in _kind else [_name]
        NAMES[f"CC-{_kind}-{_version}"] = [
            f"CC {_kind} {_version}",
            f"CC {_kind} {_version} License",
            *(
                f"Creative Commons {full} {_version}{area}{end}"
                for full in _full
                for area in ("", _area)
                for end in ("", " License", " Public License", f" License (CC {_kind} {_version})")
            ),
        ]

#: Sentences that declare a licence by its name.
DECLARATIONS = [
    f"{subject}{verb} under {article}{{name}}."
    for subject in ("", *(f"This {thing} is " for thing in ("work", "software", "project", "program", "file", "document", "article", "book")))
    for verb in ("licensed", "released", "distributed", "available")
    for article in ("", "the ", "a ")
]

#: Identifiers that SPDX has replaced, in lower case, and those that stand for them now.
RENAMED = {
    f"{kind}-{version}{old}".lower(): f"{kind}-{version}-{new}"
    for kind, _, versions in GNU
    for version in versions
    for old, new in (("", "only"), ("+", "or-later"))
}
