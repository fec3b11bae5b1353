"""Signatures of common software, content and data licenses.

Each pattern is a regular expression that matches whole words in normalized text, where words are lowercased and joined
by single spaces: "Apache License, Version 2.0" becomes ``apache license version 2 0``. Labels follow the SPDX
identifiers, lowercased and without a trailing ".0". Within a priority, ties go to the earlier rule.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Texts are prefiltered by ``keywords``, so every ``pattern`` match must contain one.

    ``priority`` resolves overlaps, and is also the confidence (in percent) that a matching text has that license.
    """

    label: str
    keywords: str
    pattern: str
    priority: int


WORDING = 98
ADDRESS = 92
NAME = 85
ABBREVIATION = 70
MENTION = 40

KEY_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?later(?: version)?"
_GPL = (
    f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
)
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE} (?:lgpl )?{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_CC = "creative commons (?:licen[sc]e )?"
_CC_SITE = "creativecommons org"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_OSI = "opensource org licenses?"
_GNU_SITE = "gnu org licenses (?:old licenses )?"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"


def _word_gap_pattern(max_words: int) -> str:
    """Return a non-greedy pattern that matches up to ``max_words`` arbitrary words."""
    return f"(?: [^ ]+){{0,{max_words}}}?"


# Excerpts from license texts and standard headers.
_WORDING = [
    (
        "mit-0",
        "hereby",
        f"permission is hereby granted free of charge{_word_gap_pattern(70)} furnished to do so the software is",
    ),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "ncsa",
        "hereby",
        f"permission is hereby granted free of charge{_word_gap_pattern(20)} to deal with the software",
    ),
    (
        "bsl-1",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "bsd-4-clause",
        "advertising",
        f"{_BSD}{_word_gap_pattern(90)} all advertising materials{_word_gap_pattern(80)} endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    ("bsd-3-clause", "endorse", f"{_BSD}{_word_gap_pattern(110)} endorse or promote"),
    ("bsd-2-clause", "redistribution", _BSD),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "0bsd",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted the",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "apache-2",
        "apache",
        f"licensed under the apache {_LICENSE} version 2 0 the {_LICENSE} you may not use",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "mpl-2",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE} v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"the contents of this file are subject to the mozilla public {_LICENSE} version 1 1",
    ),
    (
        "epl-2",
        "eclipse",
        f"accompanying materials are made available under the terms of the eclipse{_word_gap_pattern(3)} v?2 0",
    ),
    (
        "epl-1",
        "eclipse",
        f"accompanying materials are made available under the terms of the eclipse{_word_gap_pattern(3)} v?1 0",
    ),
    (
        "gpl-3",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3",
        "affero",
        "the gnu affero general public license is a free copyleft license for software",
    ),
    (
        "lgpl-3",
        "lesser",
        f"lesser general public license incorporates the terms{_word_gap_pattern(8)} general public license",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "fsfap",
        "royalty",
        "of this file with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0-1",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights to this software",
    ),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "php-3.01",
        "php",
        "this source file is subject to version 3 01 of the php license",
    ),
    (
        "psf-2",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    (
        "artistic-1-perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "ms-pl",
        "governs",
        "this license governs use of the accompanying software if you use the software you accept",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "curl",
        "copying",
        "licensed as described in the file copying which you should have received as part of this",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "us-government",
        "government",
        "(?:is a )?work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "proprietary",
        "unauthorized unauthorised",
        f"unauthori[sz]ed (?:copying|reproduction){_word_gap_pattern(10)} prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        f"no part of this{_word_gap_pattern(2)} may be reproduced",
    ),
]

# URLs and machine-readable tags.
_URLS = [
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{_OSI} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("mit", "spdx", "spdx license identifier mit(?! 0 )"),
    ("isc", "opensource spdx", f"(?:{_OSI}|spdx license identifier) isc"),
    ("zlib", "opensource spdx", f"(?:{_OSI}|spdx license identifier) zlib"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd (?:2 clause|license)"),
    ("agpl-3", "gnu", f"{_GNU_SITE}agpl(?: 3 0)?"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE}lgpl 2 1"),
    ("lgpl-2", "gnu", f"{_GNU_SITE}lgpl 2 0"),
    ("lgpl-3", "gnu", f"{_GNU_SITE}lgpl(?: 3 0)?"),
    ("gpl-2", "gnu", f"{_GNU_SITE}gpl 2 0"),
    ("gpl-3", "gnu", f"{_GNU_SITE}gpl(?: 3 0)?"),
    ("gfdl", "gnu", f"{_GNU_SITE}fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} licenses by nc"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} licenses by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} licenses by nd"),
    ("cc-by", "creativecommons", f"{_CC_SITE} licenses by"),
    ("cc0-1", "creativecommons", f"{_CC_SITE} publicdomain zero"),
    ("public-domain", "creativecommons", f"{_CC_SITE} publicdomain mark"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
]

# Full license names.
_NAMES = [
    ("mit-0", "mit", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "mit", f"(?:under the )?mit (?:x11 |expat |style )?{_LICENSE}d?"),
    ("mit", "mit", f"{_LICENSE}d? (?:under )?(?:the )?mit(?! 0 | no attribution )"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "mit", "licencia mit|(?:der|die) mit lizenz"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("bsd-4-clause", "bsd", f"(?:original|old|4 clause|four clause) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:new|modified|revised|3 clause|three clause) bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd freebsd",
        f"(?:(?:simplified|2 clause|two clause) bsd|freebsd) {_LICENSE}",
    ),
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("agpl-3-or-later", "affero", f"{_AGPL}3(?: 0)?{_OR_LATER}"),
    ("agpl-3", "affero", f"{_AGPL}3(?: 0)?"),
    ("agpl-1", "affero", f"{_AGPL}1(?: 0)?"),
    ("lgpl-3-or-later", "general", f"{_LGPL}3(?: 0)?{_OR_LATER}"),
    ("lgpl-3", "general", f"{_LGPL}3(?: 0)?"),
    ("lgpl-2.1-or-later", "general", f"{_LGPL}2 1{_OR_LATER}"),
    ("lgpl-2.1", "general", f"{_LGPL}2 1"),
    ("lgpl-2-or-later", "general", f"{_LGPL}2(?: 0)?{_OR_LATER}"),
    ("lgpl-2", "general", f"{_LGPL}2(?: 0)?"),
    ("gpl-3-or-later", "general", f"{_GPL}3(?: 0)?{_OR_LATER}"),
    ("gpl-3", "general", f"{_GPL}3(?: 0)?"),
    ("gpl-3", "general", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2-or-later", "general", f"{_GPL}2(?: 0)?{_OR_LATER}"),
    ("gpl-2", "general", f"{_GPL}2(?: 0)?"),
    ("gpl-2", "general", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-1", "general", f"{_GPL}1(?: 0)?"),
    ("gfdl-1.3", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.1", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 1"),
    (
        "mpl-2",
        "mozilla",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 1"),
    ("mpl-1", "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 0"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    (
        "epl-2",
        "eclipse",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1",
        "eclipse",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}1(?: 0)?",
    ),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common", f"common public {_LICENSE}"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    (
        "cddl-1.1",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    ("cddl-1", "distribution", f"common development and distribution {_LICENSE}"),
    ("spl-1", "sun", f"sun public {_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    (
        "eupl-1.2",
        "european",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-1-perl", "artistic", f"perl artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl-2", "educational", f"educational community {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa (?:open source )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php-3.01", "php", f"php {_LICENSE} {_VERSION_PREFIX}3 01"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("qpl-1", "q", f"q public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("efl-2", "eiffel", f"eiffel forum {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("cal-1", "cryptographic", f"cryptographic autonomy {_LICENSE}"),
    ("wtfpl", "fuck", f"do what the fuck you want to public {_LICENSE}"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl-1", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("solderpad", "solderpad", f"solderpad hardware {_LICENSE}"),
    ("sspl-1", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl-1.1", "functional", f"functional source {_LICENSE}"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    ("parity", "parity", f"parity public {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE}|restriction)"),
    (
        "openrail",
        "rail openrail",
        "open ?rail(?: m)?(?= licen[sc]e )|(?:creativeml|bigscience|bigcode) open ?rail",
    ),
    ("cc-by-nc-sa", "attribution", f"(?:{_CC})?attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"(?:{_CC})?attribution {_NC} {_ND}"),
    ("cc-by-nc", "attribution", f"(?:{_CC})?attribution {_NC}"),
    ("cc-by-sa", "attribution", f"(?:{_CC})?attribution {_SA}"),
    ("cc-by-nd", "attribution", f"(?:{_CC})?attribution {_ND}"),
    (
        "cc-by",
        "commons",
        f"{_CC}(?:attribution|namensnennung|reconocimiento|atribución|paternité)",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        f"(?:{_CC})?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{_CC})?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", f"(?:{_CC})?namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC})?(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        f"(?:{_CC})?(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nd",
        "modification",
        f"(?:{_CC})?(?:attribution|paternité) pas de modification",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        f"(?:{_CC})?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        f"(?:{_CC})?(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        f"(?:{_CC})?(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    ("cc0-1", "commons", f"{_CC}(?:zero|cc0)"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    ("odbl-1", "database", f"(?:open data commons )?open database {_LICENSE}"),
    ("odc-by-1", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("c-uda-1", "computational", "computational use of data agreement"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte(?: open licence)?"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opubl-1", "publication", f"open publication {_LICENSE}"),
]

# Abbreviations, as used in package metadata and SPDX expressions.
_ABBREVIATIONS = [
    ("mit-0", "mit", f"mit 0 {_LICENSE}|(?:identifier|{_LICENSE}) mit 0"),
    (
        "apache-2",
        "apache apache2",
        f"apache {_VERSION_PREFIX}2 0(?: {_LICENSE})?|apache ?2 {_LICENSE}",
    ),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("0bsd", "0bsd", "0bsd"),
    (
        "agpl-3-or-later",
        "agpl agplv3",
        f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)?{_OR_LATER}",
    ),
    ("agpl-3", "agpl agplv3", f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)?"),
    (
        "lgpl-3-or-later",
        "lgpl lgplv3",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?{_OR_LATER}",
    ),
    ("lgpl-3", "lgpl lgplv3", f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?"),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1{_OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1"),
    ("lgpl-2", "lgpl lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2(?: 0)?"),
    (
        "gpl-3-or-later",
        "gpl gplv3",
        f"(?:gpl {_VERSION_PREFIX}|gplv)3(?: 0)?{_OR_LATER}",
    ),
    ("gpl-3", "gpl gplv3 gpl3", f"(?:gpl {_VERSION_PREFIX}|gplv?)3(?: 0)?"),
    (
        "gpl-2-or-later",
        "gpl gplv2",
        f"(?:gpl {_VERSION_PREFIX}|gplv)2(?: 0)?{_OR_LATER}",
    ),
    ("gpl-2", "gpl gplv2 gpl2", f"(?:gpl {_VERSION_PREFIX}|gplv?)2(?: 0)?"),
    ("mpl-2", "mpl mplv2", f"(?:mpl {_VERSION_PREFIX}|mplv)2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("bsl-1", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("sspl-1", "sspl", f"sspl {_VERSION_PREFIX}1(?: 0)?"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("odbl-1", "odbl", "odbl"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
]

# Unversioned license families and generic ownership notices.
_MENTIONS = [
    (
        "agpl",
        "affero agpl",
        f"(?:gnu )?(?:affero general public {_LICENSE}|affero gpl|agpl)",
    ),
    (
        "lgpl",
        "general lgpl",
        f"(?:gnu )?(?:(?:lesser|library) general public {_LICENSE}|lgpl)",
    ),
    (
        "gpl",
        "general gpl",
        f"(?:gnu )?general public {_LICENSE}|(?:gnu|under the) gpl|gpl {_LICENSE}d?",
    ),
    ("gfdl", "documentation gfdl", f"{_GFDL}|gfdl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
]

_SIGNATURES_BY_PRIORITY = {
    WORDING: _WORDING,
    ADDRESS: _URLS,
    NAME: _NAMES,
    ABBREVIATION: _ABBREVIATIONS,
    MENTION: _MENTIONS,
}
RULES = tuple(
    Rule(*signature, priority)
    for priority, signatures in _SIGNATURES_BY_PRIORITY.items()
    for signature in signatures
)
