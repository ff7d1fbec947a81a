"""Licence detection by sentence rules.

Known licence sentences are looked up in a text's normalised words, from one sentence or line end
to another, whatever line breaks and punctuation lie between. The identifiers found, in their order,
are then matched against an ordered list of licence rules; what a rule has matched is used up, so
longer licences come before the shorter ones that share sentences.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SPDX identifiers that a source file may carry.
SPDX = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause",
    "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-1.0", "EPL-2.0",
    "GPL-2.0-only", "GPL-2.0-or-later", "GPL-2.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-3.0", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-2.1", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL-3.0",
    "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "WTFPL", "Zlib",
]

#: Known licence sentences by identifier.
SENTENCES = [
    *[(f"spdx-{name}", f"SPDX-License-Identifier: {name}") for name in SPDX],
    ("apache-2-title", "Apache License Version 2.0, January 2004"),
    ("gpl-3-title", "GNU General Public License Version 3, 29 June 2007"),
    ("gpl-2-title", "GNU General Public License Version 2, June 1991"),
    ("lgpl-3-title", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("lgpl-2.1-title", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("agpl-3-title", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("mpl-2-title", "Mozilla Public License Version 2.0"),
    ("epl-2-title", "Eclipse Public License - v 2.0"),
    ("bsl-title", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("apache-2-ref", "Licensed under the Apache License, Version 2.0."),
    ("apache-2-the-license", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache-2-compliance", "you may not use this file except in compliance with the License."),
    ("apache-2-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3-ref", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-free", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-2-free", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("mit-ref", "Released under the MIT License."),
    ("mit-ref", "Licensed under the MIT License."),
    ("mit-grant", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("mpl-2-form", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-ref", "Licensed under CC BY 4.0."),
    ("cc-by-sa-ref", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-ref", "Licensed under CC BY-NC 4.0."),
    ("reserved", "All rights reserved."),
    ("apache-2-copy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-2-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("lgpl-2-free", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    *[("lgpl-2.1-free", f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.") for work in ("library", "program")],
    *[("lgpl-3-free", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.") for work in ("library", "program")],
    ("agpl-3-free", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions, and the following disclaimer."),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("bsd-endorse", "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission."),
    ("0bsd-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("mpl-1.1-form", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("epl-1-form", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    *[("epl-2-form", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version} which {place} available at {at}://www.eclipse.org/legal/epl-{end}") for version in ("2.0", "v. 2.0", "v2.0") for place in ("is", "accompanies this distribution, and is") for at in ("http", "https") for end in ("2.0", "v20.html")],
    ("unlicense-form", "This is free and unencumbered software released into the public domain."),
    ("cc0-form", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("cc0-title", "CC0 1.0 Universal"),
    ("bsl-ref", "Distributed under the Boost Software License, Version 1.0."),
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("wtfpl-grant", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed."),
    *[(f"cc-{code}-ref", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in (("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"), ("by-nd", "Attribution-NoDerivatives"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"), ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))],
    *[(f"cc-{code}-ref", f"Licensed under CC {code.upper()} 4.0.") for code in ("by-nd", "by-nc-sa", "by-nc-nd")],
    *[(name, f"{done} under the {title}.") for done in ("Licensed", "Released", "Distributed") for name, title in (
        ("mit-ref", "MIT License"), ("apache-2-ref", "Apache License 2.0"), ("bsd-3-ref", "BSD 3-Clause License"), ("bsd-2-ref", "BSD 2-Clause License"), ("isc-ref", "ISC License"), ("gpl-3-ref", "GNU General Public License, version 3"), ("gpl-2-ref", "GNU General Public License, version 2"), ("lgpl-3-ref", "GNU Lesser General Public License, version 3"), ("lgpl-2.1-ref", "GNU Lesser General Public License, version 2.1"), ("agpl-3-ref", "GNU Affero General Public License, version 3"), ("mpl-2-ref", "Mozilla Public License 2.0"), ("epl-2-ref", "Eclipse Public License 2.0"), ("cc0-ref", "CC0 1.0"), ("unlicense-ref", "Unlicense"))],
]

#: Wording that differs from owner to owner, and what the known sentences have in its place.
OWNERS = r"neither the name of [^|]{1,200}(?:\|[^|]{1,200}){0,3}?[ |]nor the names of (?:its|their|the)[ |]contributors"
OWNER = "neither the name of the copyright holder nor the names of its contributors"

#: What may precede and follow a plain reference such as "licensed under the MIT License".
LEAD_IN = r"(?<=\|)(?:this|the|all|our) [a-z0-9 ]{1,80}? (?:is|are) (?=(?:licensed|released|distributed)[ |]under[ |]the )"
POINTER = r"[ |](?:please )?see(?: the)?(?: license| md| txt)+(?: file)?(?: for (?:more )?(?:details|information))?(?=\|)"

#: Between the identifiers of an SPDX expression; each is then read as if it had a line of its own.
SPDX_TAG = "spdx license identifier"
SPDX_JOINT = rf" (?:or|and|with) (?<={SPDX_TAG}[ |][^|]{{1,200}})"

#: Licences and the sentences they are made of, in the order in which the rules are tried.
RULES = [
    # Full texts end with the notice that they suggest for source files.
    ("GPL-3.0", ["gpl-3-title", "gpl-free"]),
    ("GPL-2.0", ["gpl-2-title", "gpl-2-free"]),
    ("LGPL-2.1", ["lgpl-2.1-title", "lgpl-2.1-free"]),
    ("AGPL-3.0", ["agpl-3-title", "agpl-3-free"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("BSL-1.0", ["bsl-title"]),
    *[(name, [f"spdx-{name}"]) for name in SPDX],
    ("Apache-2.0", ["apache-2-the-license", "apache-2-compliance", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-the-license"]),
    ("Apache-2.0", ["apache-2-ref"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-3-ref"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-2-ref"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("AGPL-3.0", ["agpl-3-ref"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("LGPL-3.0", ["lgpl-3-ref"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-free"]),
    ("LGPL-2.1", ["lgpl-2.1-ref"]),
    ("LGPL-2.0-or-later", ["lgpl-2-free"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-3.0", ["gpl-3-ref"]),
    ("GPL-2.0", ["gpl-2-ref"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-ref"]),
    ("0BSD", ["0bsd-grant"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-ref"]),
    ("MPL-2.0", ["mpl-2-form"]),
    ("MPL-2.0", ["mpl-2-ref"]),
    ("MPL-1.1", ["mpl-1.1-form"]),
    ("EPL-2.0", ["epl-2-form"]),
    ("EPL-2.0", ["epl-2-ref"]),
    ("EPL-1.0", ["epl-1-form"]),
    ("Unlicense", ["unlicense-form"]),
    ("Unlicense", ["unlicense-ref"]),
    ("CC0-1.0", ["cc0-form"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-ref"]),
    ("BSL-1.0", ["bsl-ref"]),
    ("Zlib", ["zlib-grant"]),
    ("WTFPL", ["wtfpl-grant"]),
    ("CC-BY-4.0", ["cc-by-ref"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-ref"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-ref"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-ref"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-ref"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-ref"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Every known sentence holds one of these words or parts of words, in lower case.
SIGNS = ["licen", "redistribut", "copyright", "reserved", "permi", "domain", "cc0"]


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def scan_licenses(
    docs: DataFrame, text_col: str = "text", sentences=SENTENCES, rules=RULES, signs=SIGNS
) -> DataFrame:
    """Add ``licenses``, ``license_sentences`` and ``unmatched_sentences`` (arrays of strings).

    ``license_sentences`` are the identifiers found, in the text's order; ``licenses`` follow the
    order of the rules, each once; known sentences that fit no rule are left in the last column.
    A known sentence starts and ends at a full stop, colon or semicolon before white space, or at a
    line end, and may run over any of these; case, punctuation and spacing don't matter. Texts that
    are null or empty have empty arrays. Columns of these names are replaced.
    """
    names = {normalised(text): name for name, text in sentences}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    # Where one sentence starts with another, the longer one is tried first.
    longest = sorted(names, key=len, reverse=True)
    pattern = rf"(?<=\|)(?:{'|'.join(x.replace(' ', '[ |]') for x in longest)})(?=\|)"
    text = F.lower(F.col(text_col))
    candidate = F.lit(False)
    for sign in signs:
        candidate = candidate | text.contains(sign)
    ends = F.concat(F.lit("|"), F.regexp_replace(text, r"(?<=[.:;])\s+|\n", "|"), F.lit("|"))
    words = F.regexp_replace(F.regexp_replace(ends, "[^a-z0-9|]+", " "), r" ?\|[ |]*", "|")
    words = F.regexp_replace(words, OWNERS, OWNER)
    words = F.regexp_replace(F.regexp_replace(words, LEAD_IN, ""), POINTER, "")
    words = F.regexp_replace(words, SPDX_JOINT, f"|{SPDX_TAG} ")
    matches = F.regexp_extract_all(words, F.lit(pattern), F.lit(0))
    found = F.transform(matches, lambda x: F.try_element_at(known, F.translate(x, "|", " ")))
    nothing = F.array().cast("array<string>")
    marked = docs.withColumn(
        "license_sentences", F.when(F.coalesce(candidate, F.lit(False)), found).otherwise(nothing)
    )
    table = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(f"|{'||'.join(ids)}|").alias("ids")) for name, ids in rules]
    )
    wrapped = F.array_join(F.transform("license_sentences", lambda x: F.concat(F.lit("|"), x, F.lit("|"))), "")
    start = F.struct(wrapped.alias("rest"), nothing.alias("names"))
    applied = F.aggregate(
        table,
        start,
        lambda state, rule: F.when(
            state["rest"].contains(rule["ids"]),
            F.struct(
                F.replace(state["rest"], rule["ids"], F.lit("\n")).alias("rest"),
                F.array_union(state["names"], F.array(rule["name"])).alias("names"),
            ),
        ).otherwise(state),
    )
    rest = F.filter(F.split(F.col("licenses.rest"), r"[|\n]+"), lambda x: x != "")
    return marked.withColumn("licenses", applied).withColumns(
        {"unmatched_sentences": rest, "licenses": F.col("licenses.names")}
    )
