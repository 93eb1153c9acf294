"""Reference templates that the licence scan matches documents against."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from starcast.sources import filesystem


class Template(NamedTuple):
    """A reference text for a licence: a notice, a distinctive paragraph or the full text."""

    licence: str
    terms: str
    text: str


# Maps each SPDX identifier to its licence category and the names that notices use for it.
LICENCES = {
    "MIT": ("permissive", ["the MIT License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "Zlib": ("permissive", ["the zlib License"]),
    "BSL-1.0": ("permissive", ["the Boost Software License, Version 1.0"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC0-1.0": ("public-domain", ["CC0 1.0 Universal"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "EPL-2.0": ("copyleft", ["the Eclipse Public License 2.0"]),
    "GPL-2.0": (
        "copyleft",
        ["the GNU General Public License, version 2", "the GNU GPL v2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the GNU General Public License, version 3", "the GNU GPL v3"],
    ),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "GFDL-1.3": ("copyleft", ["the GNU Free Documentation License, Version 1.3"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": ("restricted", ["CC BY-NC-SA 4.0"]),
    "CC-BY-NC-ND-4.0": ("restricted", ["CC BY-NC-ND 4.0"]),
    "LicenseRef-All-Rights-Reserved": ("restricted", []),
}

# Common phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)

# Excerpts from the public licence texts and their standard file headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. The Software is provided "as is", without warranty of any
kind, express or implied, including but not limited to the warranties of merchantability, fitness
for a particular purpose and noninfringement. In no event shall the authors or copyright holders be
liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in
the Software."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_REST = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "as is" basis,
without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Paragraphs that distinguish each licence's full text from the others.
_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions:"""
_BOOST_GRANT = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by this license (the
"Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to
prepare derivative works of the Software, and to permit third-parties to whom the Software is
furnished to do so, all subject to the following:"""
_APACHE_GRANT = """2. Grant of Copyright License. Subject to the terms and conditions of this
License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge,
royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly
display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source
or Object form."""
_CC0_PURPOSE = """For these and/or other purposes and motivations, and without any expectation of
additional consideration or compensation, the person associating CC0 with a Work (the "Affirmer"),
to the extent that he or she is an owner of Copyright and Related Rights in the Work, voluntarily
elects to apply CC0 to the Work and publicly distribute the Work under its terms, with knowledge of
his or her Copyright and Related Rights in the Work and the meaning and intended legal effect of CC0
on those rights."""
_CC_ACCEPTANCE = """By exercising the Licensed Rights (defined below), You accept and agree to be
bound by the terms and conditions of this Creative Commons {} 4.0 International Public License
("Public License"). To the extent this Public License may be interpreted as a contract, You are
granted the Licensed Rights in consideration of Your acceptance of these terms and conditions, and
the Licensor grants You such rights in consideration of benefits the Licensor receives from making
the Licensed Material available under these terms and conditions."""
_EPL_SECONDARY = """ "Secondary License" means either the GNU General Public License, Version 2.0,
or any later versions of that license, including any exceptions or additional permissions as
identified by the initial Contributor."""
_GFDL_RELICENSING = """An MMC is "eligible for relicensing" if it is licensed under this License,
and if all works that were first published under this License somewhere other than this MMC, and
subsequently incorporated in whole or in part into the MMC, (1) had no cover texts or invariant
sections, and (2) were thus incorporated prior to November 1, 2008."""
_GPL_2_PREAMBLE = """The licenses for most software are designed to take away your freedom to share
and change it. By contrast, the GNU General Public License is intended to guarantee your freedom to
share and change free software--to make sure the software is free for all its users. This General
Public License applies to most of the Free Software Foundation's software and to any other program
whose authors commit to using it. (Some other Free Software Foundation software is covered by the
GNU Lesser General Public License instead.) You can apply it to your programs, too."""
_GPL_3_PREAMBLE = """Finally, every program is threatened constantly by software patents. States
should not allow patents to restrict development and use of software on general-purpose computers,
but in those that do, we wish to avoid the special danger that patents applied to a free program
could make it effectively proprietary. To prevent this, the GPL assures that patents cannot be used
to render the program non-free."""
_LGPL_2_PREAMBLE = """This license, the Lesser General Public License, applies to some specially
designated software packages--typically libraries--of the Free Software Foundation and other authors
who decide to use it. You can use it too, but we suggest you first think carefully about whether
this license or the ordinary General Public License is the better strategy to use in any particular
case, based on the explanations below."""
_LGPL_3_OPENING = """This version of the GNU Lesser General Public License incorporates the terms
and conditions of version 3 of the GNU General Public License, supplemented by the additional
permissions listed below."""
_AGPL_PREAMBLE = """The GNU Affero General Public License is a free, copyleft license for software
and other kinds of works, specifically designed to ensure cooperation with the community in the case
of network server software."""

LICENCE_TEXTS = {
    "MIT": [_MIT_GRANT, f"{_MIT_GRANT} {_MIT_REST}"],
    "Apache-2.0": [_APACHE_OPENING, f"{_APACHE_OPENING} {_APACHE_REST}", _APACHE_GRANT],
    "BSD-2-Clause": [f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        _BSD_THIRD_CLAUSE,
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ],
    "ISC": [_ISC_GRANT],
    "Zlib": [_ZLIB_GRANT],
    "BSL-1.0": [_BOOST_GRANT],
    "CC0-1.0": [_CC0_PURPOSE],
    "CC-BY-4.0": [_CC_ACCEPTANCE.format("Attribution")],
    "CC-BY-SA-4.0": [_CC_ACCEPTANCE.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [_CC_ACCEPTANCE.format("Attribution-NonCommercial")],
    "CC-BY-ND-4.0": [_CC_ACCEPTANCE.format("Attribution-NoDerivatives")],
    "CC-BY-NC-SA-4.0": [_CC_ACCEPTANCE.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": [
        _CC_ACCEPTANCE.format("Attribution-NonCommercial-NoDerivatives")
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "MPL-2.0": [_MPL_HEADER],
    "EPL-2.0": [_EPL_SECONDARY],
    "GPL-2.0": [_GNU_HEADER.format("General", "2"), _GPL_2_PREAMBLE],
    "GPL-3.0": [_GNU_HEADER.format("General", "3"), _GPL_3_PREAMBLE],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser General", "2.1"), _LGPL_2_PREAMBLE],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General", "3"), _LGPL_3_OPENING],
    "AGPL-3.0": [_GNU_HEADER.format("Affero General", "3"), _AGPL_PREAMBLE],
    "GFDL-1.3": [_GFDL_RELICENSING],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}


def built_in_templates() -> list[Template]:
    """Return notices, SPDX tags, file headers, excerpts and short full texts of common licences."""
    return [
        Template(licence, terms, text)
        for licence, (terms, names) in LICENCES.items()
        for text in (
            *(f"{prefix} {name}" for name in names for prefix in NOTICE_PREFIXES),
            f"SPDX-License-Identifier: {licence}",
            *LICENCE_TEXTS.get(licence, ()),
        )
    ]


def read_templates(spark: SparkSession, directory: str) -> list[Template]:
    """Read one template per ``<licence>.txt`` in ``directory``, e.g. the full SPDX texts."""
    templates = []
    for path in filesystem.glob_paths(spark, f"{directory}/*.txt"):
        licence = path.rpartition("/")[2].removesuffix(".txt")
        terms, _ = LICENCES.get(licence, ("unknown", []))
        templates.append(Template(licence, terms, filesystem.read_text(spark, path)))
    return templates
