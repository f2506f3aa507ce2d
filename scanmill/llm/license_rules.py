"""Licence detection rules matching names, identifiers, URLs and distinctive phrases, in priority order.

Patterns match whole words in normalised text, which is lowercased with each run of ASCII punctuation or whitespace
collapsed to one space, so "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Keywords act as a prefilter: a rule is evaluated
only on texts containing one of its keywords, so every match of its pattern must include one.
"""

from typing import NamedTuple

# Priorities, lowest first: a generic notice, a licence family name, a specific licence's name or URL, licence text.
HINT, FAMILY, NAME, WORDING = 1, 2, 3, 4


class Rule(NamedTuple):
    priority: int
    label: str
    keywords: str
    pattern: str


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_CC = "(?:creative commons|cc)"
_CC_KEYWORDS = "commons cc"
_CC_SUFFIX = rf"(?: {_VERSION}[1-4] [05])?(?: international| unported| generic)?"
_BY = "attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "creativecommons org licenses"
_GNU_SITE = "gnu org licenses(?: old licenses)?"
_OSI_SITE = "opensource org licenses?"
_FSF = "as published by the free software foundation(?: either)? version"


def _word_gap_pattern(max_words: int) -> str:
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


_WORDING_RULES = (
    ("agpl-3.0", "affero", f"affero {_GPL} {_FSF} 3"),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_LICENSE} version 2 0 the {_LICENSE} you may not use (?:this|these) files?",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic-1.0",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    (
        "artistic-2.0",
        "artistic",
        "copyright holder maintains some artistic control over the development",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "boost-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modifications?",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of {_word_gap_pattern(20)}may be used to endorse or promote products derived",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"the names? of {_word_gap_pattern(12)}may not be used to endorse or promote products derived",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "busl-1.1",
        "production",
        "create derivative works redistribute and make non production use of the licensed work",
    ),
    (
        "cc0-1.0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "commons-clause",
        "sell",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "epl-1.0",
        "eclipse",
        f"under the terms of the eclipse public {_LICENSE} {_VERSION}1 0 which accompanies",
    ),
    (
        "epl-2.0",
        "eclipse",
        f"under the terms of the eclipse public {_LICENSE} {_VERSION}2 0 which is available",
    ),
    (
        "eupl",
        "eupl",
        "as soon they will be approved by the european commission subsequent versions of the eupl",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "fsfap",
        "royalty",
        "copying and distribution of this file with or without modification "
        + _word_gap_pattern(6)
        + "royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("gpl-1.0", "foundation", f"gnu {_GPL} {_FSF} 1"),
    ("gpl-2.0", "foundation", f"gnu {_GPL} {_FSF} 2"),
    ("gpl-2.0", "1991", f"gnu {_GPL} version 2 june 1991"),
    ("gpl-3.0", "foundation", f"gnu {_GPL} {_FSF} 3"),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu {_GPL} is a free copyleft {_LICENSE} for software and other kinds of works",
    ),
    (
        "hpnd",
        "fee",
        "distribute this software and its (?:associated )?documentation for any purpose and without fee",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted the software",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "library", f"library {_GPL} {_FSF} 2"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_FSF} 2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_FSF} 3"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "mit",
        "obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla public {_LICENSE} version 1 1",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE}",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components "
        + _word_gap_pattern(6)
        + "may be sold",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "perl",
        "perl",
        "under the same terms as (?:perl|the perl 5 programming language system) itself",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|use) {_word_gap_pattern(12)}prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        f"no part of this {_word_gap_pattern(2)}may be reproduced",
    ),
    (
        "proprietary",
        "written",
        f"not be (?:copied|reproduced) {_word_gap_pattern(14)}written (?:permission|consent)",
    ),
    (
        "sleepycat",
        "accompanied",
        "redistributions in any form must be accompanied by information on how to obtain",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

_NAME_RULES = (
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("afl-2.1", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION}2 1"),
    ("afl-3.0", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION}3 0"),
    ("agpl-1.0", "affero agpl", f"(?:affero {_GPL}|agpl) {_VERSION}1(?: 0)?"),
    ("agpl-3.0", "affero", f"affero (?:{_GPL}|gpl) {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl(?: {_VERSION}|v?)3(?: 0)?"),
    ("agpl-3.0", "agpl", f"{_GNU_SITE} agpl(?: 3 0)?"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}(?: identifier)?|licen[cs]ed under(?: the)?) apache {_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic(?: {_LICENSE})? {_VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic(?: {_LICENSE})? {_VERSION}2 0"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    ("boost-1.0", "boost bsl", f"boost software {_LICENSE}(?: {_VERSION}1 0)?|bsl 1 0"),
    ("boost-1.0", "boost", "boost org license 1 0 txt"),
    ("bsd-1-clause", "bsd", f"bsd 1 clause(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "simplified freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-2-clause-patent",
        "bsd",
        f"bsd (?:2 clause )?(?:plus )?patent(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}(?: 1 1)?|busl 1 1"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cc-by", _CC_KEYWORDS, f"{_CC} {_BY}{_CC_SUFFIX}"),
    ("cc-by", _CC_KEYWORDS, f"{_CC} by (?:{_VERSION}[1-4] [05]|{_LICENSE})"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by [1-4] [05]"),
    ("cc-by-nc", _CC_KEYWORDS, f"{_CC} {_BY} {_NC}{_CC_SUFFIX}"),
    ("cc-by-nc", _CC_KEYWORDS, f"{_CC} by nc{_CC_SUFFIX}"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc [1-4] [05]"),
    ("cc-by-nc-nd", _CC_KEYWORDS, f"{_CC} {_BY} {_NC} {_ND}{_CC_SUFFIX}"),
    ("cc-by-nc-nd", _CC_KEYWORDS, f"{_CC} by nc nd{_CC_SUFFIX}"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc) [1-4] [05]"),
    ("cc-by-nc-sa", _CC_KEYWORDS, f"{_CC} {_BY} {_NC} {_SA}{_CC_SUFFIX}"),
    ("cc-by-nc-sa", _CC_KEYWORDS, f"{_CC} by nc sa{_CC_SUFFIX}"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa [1-4] [05]"),
    ("cc-by-nd", _CC_KEYWORDS, f"{_CC} {_BY} {_ND}{_CC_SUFFIX}"),
    ("cc-by-nd", _CC_KEYWORDS, f"{_CC} by nd{_CC_SUFFIX}"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd [1-4] [05]"),
    ("cc-by-sa", _CC_KEYWORDS, f"{_CC} {_BY} {_SA}{_CC_SUFFIX}"),
    ("cc-by-sa", _CC_KEYWORDS, f"{_CC} by sa{_CC_SUFFIX}"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa [1-4] [05]"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        "(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    (
        "cc-pdm-1.0",
        "mark",
        "(?:creative commons )?public domain mark(?: 1 0)?|creativecommons org publicdomain mark",
    ),
    (
        "cc0-1.0",
        "cc0",
        "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    (
        "cc0-1.0",
        "zero",
        f"{_CC} zero(?: {_VERSION}1 0)?|creativecommons org publicdomain zero",
    ),
    (
        "cddl-1.0",
        "development cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION}1 0",
    ),
    (
        "cddl-1.1",
        "development cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION}1 1",
    ),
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
    (
        "cecill-2.1",
        "cecill",
        f"cecill(?: free software {_LICENSE} agreement| {_LICENSE})? {_VERSION}2 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("classpath-exception", "classpath", "(?:with|the) (?:gnu )?classpath exception"),
    (
        "commons-clause",
        "commons",
        f"commons clause {_LICENSE} condition|(?:with|the) commons clause",
    ),
    ("cpal-1.0", "attribution cpal", f"common public attribution {_LICENSE}|cpal 1 0"),
    ("cpl-1.0", "common cpl", f"common public {_LICENSE}|cpl 1 0"),
    ("cpol", "project cpol", f"code project open {_LICENSE}|cpol 1 02"),
    ("dl-de-2.0", "datenlizenz", "datenlizenz deutschland (?:namensnennung|zero)"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION}2 0",
    ),
    ("efl-2.0", "eiffel efl", f"eiffel forum {_LICENSE}|efl 2 0"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION}1 0|eclipse org legal epl v10",
    ),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}2 0"),
    ("etalab-2.0", "ouverte etalab", f"licence ouverte {_VERSION}2 0|etalab 2 0"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION}1 2",
    ),
    ("fsl-1.1", "functional", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION}1 3",
    ),
    ("gfdl-1.3", "fdl", f"{_GNU_SITE} fdl 1 3"),
    ("gpl-1.0", "gnu", f"gnu {_GPL} {_VERSION}1(?: 0)?"),
    ("gpl-1.0", "gpl gplv1", "gpl 1 0|gplv1"),
    (
        "gpl-2.0",
        "gnu",
        f"gnu {_GPL} (?:gpl )?{_VERSION}2(?: 0)?|version 2 of the gnu {_GPL}",
    ),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?: {_VERSION}|v?)2(?: 0)?"),
    (
        "gpl-3.0",
        "gnu",
        f"gnu {_GPL} (?:gpl )?{_VERSION}3(?: 0)?|version 3 of the gnu {_GPL}",
    ),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?: {_VERSION}|v?)3(?: 0)?"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE}(?: identifier)? isc|{_OSI_SITE} isc"),
    ("lal", "libre art", f"licence art libre|free art {_LICENSE}"),
    ("lgpl-2.0", "library", f"library {_GPL} {_VERSION}2(?: 0)?"),
    ("lgpl-2.0", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION}|v?)2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"lesser (?:{_GPL}|gpl) {_VERSION}2 1"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION}|v?)2 1"),
    ("lgpl-3.0", "lesser", f"lesser (?:{_GPL}|gpl) {_VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl(?: {_VERSION}|v?)3(?: 0)?"),
    ("libpng", "libpng png", f"(?:libpng|png reference library) {_LICENSE}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl 1 3[abc]?"),
    ("lpl-1.02", "lucent", f"lucent public {_LICENSE}"),
    ("miros", "miros", f"miros {_LICENSE}"),
    (
        "mit",
        "mit",
        f"(?:released|licen[cs]ed|distributed|available) under (?:the )?(?:terms of the )?mit {_LICENSE}",
    ),
    ("mit", "mit", f"{_LICENSE} identifier mit|mit licen[cs]ed|{_OSI_SITE} mit"),
    ("mit", "expat", f"(?:mit )?expat {_LICENSE}"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {_LICENSE}|{_LICENSE} identifier mit 0",
    ),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 0"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2 0"),
    ("ms-pl", "microsoft pl", f"microsoft (?:public|permissive) {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE}|ms rl"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan (?:permissive software {_LICENSE}|psl) {_VERSION}2|mulanpsl 2 0",
    ),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa (?:open source )?{_LICENSE}"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl(?: {_VERSION}1 0)?"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:sil )?open font {_LICENSE}(?: {_VERSION}1 1)?|ofl 1 1|scripts sil org ofl",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"open government {_LICENSE} {_VERSION}3(?: 0)?|ogl uk 3 0",
    ),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail (?:m|{_LICENSE})"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("osl-2.1", "software osl", f"(?:open software {_LICENSE}|osl) {_VERSION}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {_LICENSE}|osl) {_VERSION}3 0"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication (?:and )?{_LICENSE}|pddl 1 0",
    ),
    ("php", "php", f"php {_LICENSE}(?: {_VERSION}3 01?)?"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("qpl-1.0", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}|same terms as ruby"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl-1.0", "sun", f"sun public {_LICENSE}"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {_LICENSE}|sspl {_VERSION}1(?: 0)?",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}|unicode dfs 201[56]"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("upl-1.0", "universal upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document |software and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|{_LICENSE} identifier zlib"),
    ("zpl", "zope zpl", f"zope public {_LICENSE}|zpl 2 [01]"),
)

# Match the three most common licence families by their standard names.
BASE_RULES = (
    Rule(FAMILY, "mit", "mit", "mit license"),
    Rule(FAMILY, "apache", "apache", "apache license"),
    Rule(FAMILY, "gpl", "general", "general public license"),
)

_FAMILY_RULES = (
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero agpl", f"affero (?:{_GPL}|gpl)|agpl"),
    ("apache", "apache", f"apache (?:licence|software {_LICENSE})"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:under|of) the (?:perl )?artistic {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    (
        "cddl",
        "development cddl",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("cecill", "cecill", "cecill"),
    (
        "creative-commons",
        "commons creativecommons",
        "creative commons|creativecommons org",
    ),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("gfdl", "documentation gfdl", f"free documentation {_LICENSE}|gfdl"),
    ("gpl", "general gnu gpl", f"general public licence|gnu public {_LICENSE}|gpl"),
    ("lgpl", "lesser library lgpl", f"(?:lesser|library) (?:{_GPL}|gpl)|lgpl"),
    ("mit", "mit", f"mit (?:licence|style {_LICENSE})"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
)

_HINT_RULES = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits (?:réservés|reserves)"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "copyright-notice",
        "copyright ©",
        "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9][0-9]",
    ),
    (
        "no-redistribution",
        "redistribute redistribution",
        "(?:do|may) not redistribute|not for redistribution",
    ),
    (
        "no-text-mining",
        "mining",
        f"(?:rights|reserved) {_word_gap_pattern(5)}text and data mining",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    ("some-rights-reserved", "reserved", "some rights reserved"),
)

RULES = (
    *(Rule(WORDING, *rule) for rule in _WORDING_RULES),
    *(Rule(NAME, *rule) for rule in _NAME_RULES),
    *BASE_RULES,
    *(Rule(FAMILY, *rule) for rule in _FAMILY_RULES),
    *(Rule(HINT, *rule) for rule in _HINT_RULES),
)
