"""Find license notices in texts with ordered signature rules, using Spark's own functions only.

Each rule has a keyword and a regular expression. A text is tested against a rule only if it
holds the rule's keyword. Where detections overlap, one that lies inside another is dropped;
of two in the same place the earlier rule's stays.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: License, keyword, and how notices name it. A blank stands for white space and comment marks.
NAMES = r"""
apache-2.0 | apache | apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?
apache-1.1 | apache | apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?1\.1
apache-1.0 | apache | apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?1\.0
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?:,? (?:version |v\.? ?)3(?:\.0)?)?
agpl-1.0 | affero | affero general public licen[cs]e,? (?:version |v\.? ?)1(?:\.0)?
lgpl-2.0 | library general | (?:gnu )?library general public licen[cs]e(?:,? (?:version |v\.? ?)2(?:\.0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e,? (?:version |v\.? ?)2\.1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e,? (?:version |v\.? ?)3(?:\.0)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
gpl-1.0 | general public | (?:gnu )?general public licen[cs]e,? (?:version |v\.? ?)1(?:\.0)?
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e,? (?:version |v\.? ?)2(?:\.0)?
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e,? (?:version |v\.? ?)3(?:\.0)?
gpl | general public | (?:gnu )?general public licen[cs]e
gfdl-1.1 | free documentation | (?:gnu )?free documentation licen[cs]e,? (?:version |v\.? ?)1\.1
gfdl-1.2 | free documentation | (?:gnu )?free documentation licen[cs]e,? (?:version |v\.? ?)1\.2
gfdl-1.3 | free documentation | (?:gnu )?free documentation licen[cs]e(?:,? (?:version |v\.? ?)1\.3)?
mit | mit | (?:the )?(?:mit|expat) licen[cs]e
mit-0 | mit no attribution | mit no attribution(?: licen[cs]e)?
bsd-4-clause | bsd | (?:bsd 4.clause|4.clause bsd|original bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3.clause|3.clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-2-clause | bsd | (?:bsd 2.clause|2.clause bsd|simplified bsd|freebsd)(?: licen[cs]e)
0bsd | bsd | (?:zero.clause bsd|bsd zero.clause)(?: licen[cs]e)?
bsd | bsd | bsd(?:.style)? licen[cs]e
isc | isc | isc licen[cs]e
mpl-1.0 | mozilla | mozilla public licen[cs]e,? (?:version |v\.? ?)1\.0
mpl-1.1 | mozilla | mozilla public licen[cs]e,? (?:version |v\.? ?)1\.1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?:,? (?:version |v\.? ?)2(?:\.0)?)?
epl-1.0 | eclipse | eclipse public licen[cs]e,?(?: -)? (?:version |v\.? ?)1(?:\.0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?:,?(?: -)? (?:version |v\.? ?)2(?:\.0)?)?
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?:,?(?: -)? (?:version |v\.? ?)1(?:\.0)?)?
cddl-1.0 | common development | common development and distribution licen[cs]e(?:,? (?:version |v\.? ?)1\.0)?
cddl-1.1 | common development | common development and distribution licen[cs]e,? (?:version |v\.? ?)1\.1
cpl-1.0 | common public | common public licen[cs]e(?:,? (?:version |v\.? ?)1\.0)?
cpal-1.0 | common public attribution | common public attribution licen[cs]e(?:,? (?:version |v\.? ?)1\.0)?
eupl-1.1 | european union | european union public licen[cs]e,? (?:version |v\.? ?)1\.1
eupl-1.2 | european union | european union public licen[cs]e(?:,? (?:version |v\.? ?)1\.2)?
cecill-2.1 | cecill | cecill(?:.2\.1)?(?: free software)? licen[cs]e
artistic-1.0 | artistic | artistic licen[cs]e,? (?:version |v\.? ?)?1\.0
artistic-2.0 | artistic | artistic licen[cs]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?
bsl-1.0 | boost | boost software licen[cs]e(?:,?(?: -)? (?:version |v\.? ?)?1\.0)?
busl-1.1 | business source | business source licen[cs]e(?:,? (?:version |v\.? ?)?1\.1)?
sspl-1.0 | server side | server side public licen[cs]e(?:,? (?:version |v\.? ?)?1)?
elastic-2.0 | elastic | elastic licen[cs]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial licen[cs]e
polyform-small-business-1.0.0 | polyform | polyform small business licen[cs]e
zlib | zlib | zlib(?:/libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
python-2.0 | python | (?:psf|python(?: software foundation)?) licen[cs]e(?: agreement)?
php-3.01 | php | php licen[cs]e(?:,? (?:version |v\.? ?)?3\.01)?
ruby | ruby | ruby licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | public license | do what the f\S+ you want to public licen[cs]e
cc0-1.0 | cc0 | cc0(?: 1\.0)?(?: universal)?
cc-by-1.0 | attribution | creative commons attribution 1\.0
cc-by-2.0 | attribution | creative commons attribution 2\.0
cc-by-3.0 | attribution | creative commons attribution 3\.0
cc-by-4.0 | attribution | creative commons attribution(?: 4\.0)?(?: international)?
cc-by-sa-3.0 | attribution | creative commons attribution.share.?alike 3\.0
cc-by-sa-4.0 | attribution | creative commons attribution.share.?alike(?: 4\.0)?
cc-by-nc-4.0 | attribution | creative commons attribution.non.?commercial(?: 4\.0)?
cc-by-nc-sa-4.0 | attribution | creative commons attribution.non.?commercial.share.?alike(?: 4\.0)?
cc-by-nd-4.0 | attribution | creative commons attribution.no.?deriv(?:ative)?s(?: 4\.0)?
cc-by-nc-nd-4.0 | attribution | creative commons attribution.non.?commercial.no.?deriv(?:ative)?s(?: 4\.0)?
odbl-1.0 | open database | open database licen[cs]e
odc-by-1.0 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | public domain | public domain dedication (?:and|&) licen[cs]e
ofl-1.1 | open font | (?:sil )?open font licen[cs]e(?:,? (?:version |v\.? ?)?1\.1)?
ncsa | ncsa | (?:university of illinois/)?ncsa open source licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
osl-3.0 | open software | open software licen[cs]e(?:,? (?:version |v\.? ?)?3\.0)?
afl-3.0 | academic free | academic free licen[cs]e(?:,? (?:version |v\.? ?)?3\.0)?
upl-1.0 | universal permissive | universal permissive licen[cs]e
vim | vim | vim licen[cs]e
w3c | w3c | w3c software(?: notice and)? licen[cs]e
apsl-2.0 | apple public | apple public source licen[cs]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?
blueoak-1.0.0 | blue oak | blue oak model licen[cs]e(?: 1\.0\.0)?
cecill-b | cecill-b | cecill-b(?: free software)? licen[cs]e
cecill-c | cecill-c | cecill-c(?: free software)? licen[cs]e
cua-opl-1.0 | cua office | cua office public licen[cs]e
ecl-2.0 | educational community | educational community licen[cs]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?
efl-2.0 | eiffel forum | eiffel forum licen[cs]e(?:,? (?:version |v\.? ?)?2)?
etalab-2.0 | licence ouverte | licence ouverte(?:/open licence)?
ftl | freetype | freetype (?:project )?licen[cs]e
ijg | jpeg group | independent jpeg group(?:'s)? (?:software|licen[cs]e)
imagemagick | imagemagick | imagemagick licen[cs]e
info-zip | info-zip | info-zip licen[cs]e
intel | intel open source | intel open source licen[cs]e
ipl-1.0 | ibm public | ibm public licen[cs]e(?:,? (?:version |v\.? ?)?1\.0)?
llama-community | llama | llama (?:\d(?:\.\d)? )?community licen[cs]e
lppl-1.3c | latex project | latex project public licen[cs]e
mulanpsl-2.0 | mulan | mulan permissive software licen[cs]e
nasa-1.3 | nasa open source | nasa open source agreement
nokia | nokia open source | nokia open source licen[cs]e
oclc-2.0 | oclc research | oclc research public licen[cs]e
ogl-3.0 | open government | open government licen[cs]e(?:,? (?:version |v\.? ?)?3\.0)?
openrail | rail | (?:creativeml |bigscience )?(?:open ?)?rail(?:-| )?[ms+]* licen[cs]e
parity-7.0.0 | parity public | parity public licen[cs]e
qpl-1.0 | q public | q public licen[cs]e
rpl-1.5 | reciprocal public | reciprocal public licen[cs]e
simpl-2.0 | simple public | simple public licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
spl-1.0 | sun public | sun public licen[cs]e
tcl | tcl/tk | tcl/tk licen[cs]e
watcom-1.0 | watcom | sybase open watcom public licen[cs]e
x11 | x11 | x11 licen[cs]e
zpl-2.1 | zope | zope public licen[cs]e
public-domain | public domain | (?:in|into|to) the public domain
"""

#: Whole notices without a name: license, keyword, words of the notice.
NOTICES = r"""
mit | free of charge | permission is hereby granted, free of charge, to any person obtaining a copy of this software
isc | with or without fee | permission to use, copy, modify,? and/or distribute this software for any purpose with or without fee
bsd-2-clause | source and binary | redistribution and use in source and binary forms,? with or without modification,? are permitted
bsd-3-clause | endorse or promote | neither the names? of .{1,80}? may be used to endorse or promote products
zlib | as-is | this software is provided .as-is., without any express or implied warranty
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl | free software | this program is free software[;:,] you can redistribute it and/or modify it
lgpl | free software | this library is free software[;:,] you can redistribute it and/or modify it
agpl-3.0 | gnu affero | you should have received a copy of the gnu affero general public license
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
apache-2.0 | in compliance with the license | you may not use this (?:file|software|work) except in compliance with the license
apache-2.0 | distributed under the license | unless required by applicable law or agreed to in writing,? software distributed under the license
beerware | beer | you can buy me a beer in return
bsd | governed by a bsd | use of this source code is governed by a bsd.style license
bsd | list of conditions | redistributions of source code must retain the above copyright notice,? this list of conditions
bsd | in binary form | redistributions in binary form must reproduce the above copyright notice
bsd | copyright holders and contributors | this software is provided by the copyright holders and contributors .?as is
bsd-3-clause | endorse or promote | to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsl-1.0 | free of charge | permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
busl-1.1 | change license | the licensor hereby grants you the right .{0,200}? change license
cc0-1.0 | waived all copyright | has waived all copyright and related or neighboring rights
cddl-1.0 | common development | subject to the terms of the common development and distribution license
epl-2.0 | accompanying materials | this program and the accompanying materials are made available under the terms of the eclipse public license
gfdl-1.3 | invariant sections | with no invariant sections,? no front.cover texts,? and no back.cover texts
gfdl-1.3 | modify this document | permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license
gpl | any later version | either version \d(?:\.\d)? of the license,? or \(?at your option\)? any later version
gpl | gnu general public | you should have received a copy of the gnu general public license
gpl | hope that it will be useful | this program is distributed in the hope that it will be useful,? but without any warranty
gpl | verbatim copies | everyone is permitted to copy and distribute verbatim copies of this license document
hpnd | without fee | permission to use, copy, modify,? and distribute this software and its documentation for any purpose and without fee
isc | permission notice appear | provided that the above copyright notice and this permission notice appear in all copies
json | not evil | the software shall be used for good, not evil
lgpl | gnu lesser | you should have received a copy of the gnu lesser general public license
lgpl | hope that it will be useful | this library is distributed in the hope that it will be useful,? but without any warranty
mit | substantial portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions
mit | without warranty of any kind | the software is provided .?as is.?,? without warranty of any kind,? express or implied
mpl-1.1 | contents of this file | the contents of this file are subject to the (?:terms of the )?mozilla public license
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license
noncommercial | commercial use | (?:for non.?commercial use only|commercial use is (?:strictly )?(?:prohibited|forbidden))
ofl-1.1 | font software | this font software is licensed under the sil open font license
ofl-1.1 | reserved font name | with reserved font names?
openssl | openssl toolkit | developed by the openssl project for use in the openssl toolkit
proprietary | trade secret | contains? (?:confidential|proprietary) .{0,60}?trade secrets?
proprietary | disclosure agreement | (?:subject to|under) (?:an? |the )?non.?disclosure agreement
proprietary | reverse engineer | (?:may|shall|must) not (?:modify,? )?(?:copy,? )?reverse engineer
proprietary | evaluation purposes | licen[cs]ed for evaluation purposes only
public-domain | no rights reserved | no rights reserved
python-2.0 | psf is making | psf is making python .{0,40}?available to licensee
research-only | research purposes | for (?:academic|research|non.?profit) .{0,30}?purposes only
unlicense | anyone is free | anyone is free to copy, modify, publish, use, compile, sell,? or distribute this software
wtfpl | changing it is allowed | verbatim or modified copies of this license document,? and changing it is allowed
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | altered source | altered source versions must be plainly marked as such
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution) .{0,60}?(?:is )?(?:strictly )?prohibited
"""

#: Short names: license, keyword, and how notices write it.
SHORT = r"""
agpl-3.0 | agpl | (?:gnu )?agpl(?:-| )?(?:version |v\.? ?)?3(?:\.0)?
lgpl-2.0 | lgpl | (?:gnu )?lgpl(?:-| )?(?:version |v\.? ?)?2(?:\.0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl(?:-| )?(?:version |v\.? ?)?2\.1
lgpl-3.0 | lgpl | (?:gnu )?lgpl(?:-| )?(?:version |v\.? ?)?3(?:\.0)?
gpl-1.0 | gpl | (?:gnu )?gpl(?:-| )?(?:version |v\.? ?)?1(?:\.0)?
gpl-2.0 | gpl | (?:gnu )?gpl(?:-| )?(?:version |v\.? ?)?2(?:\.0)?
gpl-3.0 | gpl | (?:gnu )?gpl(?:-| )?(?:version |v\.? ?)?3(?:\.0)?
apache-2.0 | apache | licen[cs]ed under (?:the )?apache(?:-| )?(?:version |v\.? ?)?2(?:\.0)?
apache-2.0 | apache | apache(?:-| )(?:version |v\.? ?)?2(?:\.0)? licen[cs]ed?
mit | mit | licen[cs]ed under (?:the )?mit
mit | mit | mit.licen[cs]ed
isc | isc | licen[cs]ed under (?:the )?isc
bsd | bsd | licen[cs]ed under (?:the )?bsd
mpl-1.1 | mpl | mpl(?:-| )?(?:version |v\.? ?)?1\.1
mpl-2.0 | mpl | mpl(?:-| )?(?:version |v\.? ?)?2(?:\.0)?
epl-1.0 | epl | epl(?:-| )?(?:version |v\.? ?)?1\.0
epl-2.0 | epl | epl(?:-| )?(?:version |v\.? ?)?2\.0
eupl-1.2 | eupl | eupl(?:-| )?(?:version |v\.? ?)?1\.2
"""

#: Web addresses of license texts: license, keyword, address.
ADDRESSES = r"""
apache-2.0 | apache.org | apache\.org/licenses/license-2\.0
apache-1.1 | apache.org | apache\.org/licenses/license-1\.1
agpl-3.0 | gnu.org | gnu\.org/licenses/agpl(?:-3\.0)?
lgpl-2.1 | gnu.org | gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
lgpl-3.0 | gnu.org | gnu\.org/licenses/lgpl-3\.0
lgpl | gnu.org | gnu\.org/licenses/lgpl
gpl-1.0 | gnu.org | gnu\.org/licenses/(?:old-licenses/)?gpl-1\.0
gpl-2.0 | gnu.org | gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0
gpl-3.0 | gnu.org | gnu\.org/licenses/gpl-3\.0
gpl | gnu.org | gnu\.org/licenses/gpl
gfdl-1.3 | gnu.org | gnu\.org/licenses/fdl(?:-1\.3)?
mpl-1.1 | mozilla.org | mozilla\.org/mpl/(?:mpl-)?1\.1
mpl-2.0 | mozilla.org | mozilla\.org/(?:en-us/)?mpl/2\.0
epl-1.0 | eclipse.org | eclipse\.org/legal/epl-v10
epl-2.0 | eclipse.org | eclipse\.org/legal/epl-(?:v20|2\.0)
bsl-1.0 | boost.org | boost\.org/license_1_0
unlicense | unlicense.org | unlicense\.org
wtfpl | wtfpl.net | wtfpl\.net
ofl-1.1 | sil.org | scripts\.sil\.org/ofl
cc0-1.0 | creativecommons.org | creativecommons\.org/publicdomain/zero/1\.0
public-domain | creativecommons.org | creativecommons\.org/publicdomain/mark/1\.0
"""
#: Creative Commons licenses have one form of address: creativecommons.org/licenses/by-sa/4.0.
COMMONS = [f"{kind}-{version}" for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]

#: Beginnings of words of which every notice holds one; most texts hold none and are not looked at further.
SIGNS = """
licens licenc spdx domain cc0 attribution clause bsd permission redistribut endorse warranty unencumbered confidential unauthorized
gpl mpl epl eupl /ofl wtfpl creativecommons waived misrepresented altered beer evil disclosure secret commercial purposes invariant
reserved engineer anyone developed advertising contributors agreement jpeg
""".split()
BLANK = r"[\s*#/]+"

WORD, BETWEEN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Phrases reported with their place, and the label each gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
DETECTION = "struct<start:int,end:int,rule:int,label:string,score:double>"


def rows(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ", 2)] for line in table.strip().splitlines()]


def license_rules() -> list[dict]:
    """All rules in order: machine-readable tags, whole notices, web addresses, names."""
    names = rows(NAMES)
    ids = list(dict.fromkeys(name for name, _, _ in names))
    escaped = [(name, name.replace(".", r"\.")) for name in ids]
    tags = [(name, "spdx-license", rf"spdx-license-identifier: {e}(?:-only|-or-later)?(?![\w.-])", 1.0) for name, e in escaped]
    sites = [(name, "/licenses/", rf"(?:opensource\.org|spdx\.org|choosealicense\.com)/licenses/{e}(?![\w-])", 0.9) for name, e in escaped]
    notices = [(name, key, pattern, 0.95) for name, key, pattern in rows(NOTICES)]
    named = [(name, key, pattern, 0.8) for name, key, pattern in names]
    addresses = [(name, key, rf"{pattern}(?!\w)", 0.9) for name, key, pattern in rows(ADDRESSES)]
    commons = [(f"cc-{c}", "creativecommons.org", rf"creativecommons\.org/licenses/{c.replace('-', '[-/]').replace('.', chr(92) + '.')}(?!\w)", 0.9) for c in COMMONS]
    short = [(name, key, rf"{pattern}(?!\.?\w)", 0.8) for name, key, pattern in rows(SHORT)]
    found = [*tags, *notices, *sites, *addresses, *commons, *named, *short]
    return [{"rule": k, "label": n, "keyword": key, "pattern": r"(?is)(?<![\w])" + p.replace(" ", f"(?:{BLANK})"), "score": s} for k, (n, key, p, s) in enumerate(found)]


def places(text: Column, rule: Column) -> Column:
    """Where a rule's pattern matches, as an array of detections."""
    pattern = rule["pattern"]
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + pair["size"]
        one = F.struct(start.alias("start"), end.alias("end"), rule["rule"].alias("rule"), rule["label"].alias("label"), rule["score"].alias("score"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{DETECTION}>").alias("found"))
    return F.aggregate(pairs, begin, add, lambda done: done["found"])


def outermost(found: Column) -> Column:
    """Detections that do not lie inside another; of equal ones the first rule's."""
    order = F.array_sort(F.transform(found, lambda d: F.struct(d["start"], (-d["end"]).alias("back"), d["rule"], d["label"], d["score"])))

    def add(done: Column, d: Column) -> Column:
        end = -d["back"]
        one = F.struct(d["start"].alias("start"), end.alias("end"), d["rule"].alias("rule"), d["label"].alias("label"), d["score"].alias("score"))
        inside = end <= done["reach"]
        return F.struct(F.greatest(done["reach"], end).alias("reach"), F.when(inside, done["kept"]).otherwise(F.concat(done["kept"], F.array(one))).alias("kept"))

    begin = F.struct(F.lit(-1).alias("reach"), F.array().cast(f"array<{DETECTION}>").alias("kept"))
    return F.aggregate(order, begin, add, lambda done: done["kept"])


def scan_licenses(docs: DataFrame, rules: list[dict] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: the license notices of each whole text, in order.

    Each has ``start`` and ``end`` (characters), ``rule``, ``label`` and ``score``. Null and
    empty texts have none. An input column named ``licenses`` is replaced.
    """
    text, lower = F.coalesce("text", F.lit("")), F.col("__lower")
    table = F.from_json(F.lit(json.dumps(license_rules() if rules is None else rules)), "array<struct<rule:int,label:string,keyword:string,pattern:string,score:double>>")
    signs = reduce(Column.__or__, (F.contains(lower, F.lit(sign)) for sign in SIGNS))
    held = F.filter(table, lambda r: F.contains(F.col("__lowered"), F.regexp_replace(r["keyword"], BLANK, " ")))
    found = F.flatten(F.transform(held, lambda r: places(text, r)))
    gated = docs.withColumn("__lower", F.lower(text)).withColumn("__lowered", F.when(signs, F.regexp_replace(lower, BLANK, " ")))
    none = F.array().cast(f"array<{DETECTION}>")
    return gated.withColumn("licenses", F.when(F.col("__lowered").isNotNull(), outermost(found)).otherwise(none)).drop("__lower", "__lowered")


def phrase_pattern(phrase: str) -> str:
    """Matches the phrase's words where they stand one after the other."""
    return rf"(?i)(?<!{WORD}){phrase.replace(' ', BETWEEN + '+')}(?!{WORD})"


def count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"{BETWEEN}+"), "")).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the places of the phrases in each whole ``text``.

    Adds ``n_words``, ``n_base`` (all places), ``first_word`` and ``last_word`` (the first and
    last start, in words from 0) and ``base`` (the phrases' labels). A null text has no words.
    """
    text, held = F.coalesce("text", F.lit("")), F.col("__held")
    patterns = {label: phrase_pattern(phrase) for phrase, label in PHRASES.items()}
    anywhere = "|".join(f"(?:{p})" for p in patterns.values())
    # A phrase's longest word must occur before the slower pattern is tried.
    longest = (F.lit(max(phrase.split(), key=len)) for phrase in PHRASES)
    possible = reduce(Column.__or__, (F.contains(F.col("__lower"), word) for word in longest))
    before_first = F.split(text, anywhere, 2)[0]
    before_last = F.regexp_extract(text, rf"(?s)^(.*)(?:{anywhere})", 1)
    labels = F.array_compact(F.array(*(F.when(text.rlike(p), F.lit(label)) for label, p in patterns.items())))
    added = {
        "n_words": count_words(text),
        "n_base": F.when(held, F.regexp_count(text, F.lit(anywhere))).otherwise(0).cast("long"),
        "first_word": F.when(held, count_words(before_first)),
        "last_word": F.when(held, count_words(before_last)),
        "base": F.when(held, labels).otherwise(F.array().cast("array<string>")),
    }
    gated = docs.withColumn("__lower", F.lower(text)).withColumn("__held", F.when(possible, text.rlike(anywhere)).otherwise(False))
    return gated.withColumns(added).drop("__lower", "__held")
