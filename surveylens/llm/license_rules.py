"""Signature rules for license notices, most specific first within each family.

A rule is a label, a word every match holds (the gate), and a regular expression
over lower-cased words joined by single spaces. Earlier rules win where two
notices overlap without one holding the other.
"""

from __future__ import annotations

#: Phrases that are always reported, in every place: label and wording.
BASE_PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

_V = r"(?: version| v)?"

RULES = [
    # GNU family
    ("agpl-3.0-or-later", "affero", r"(?:gnu )?affero general public licen[sc]e" + _V + r" 3(?: 0)? or(?: at your option)? any later version"),
    ("agpl-3.0-only", "affero", r"(?:gnu )?affero general public licen[sc]e" + _V + r" 3(?: 0)? only"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e" + _V + r" 3(?: 0)?"),
    ("agpl-1.0", "affero", r"affero general public licen[sc]e" + _V + r" 1(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3.0", "agpl", r"agpl(?: v?3(?: 0)?)(?: or later| only)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3"),
    ("agpl", "agpl", r"gnu agpl"),
    ("lgpl-3.0-or-later", "lesser", r"(?:gnu )?lesser general public licen[sc]e" + _V + r" 3(?: 0)? or(?: at your option)? any later version"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e" + _V + r" 3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser", r"(?:gnu )?lesser general public licen[sc]e" + _V + r" 2 1 or(?: at your option)? any later version"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e" + _V + r" 2 1"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public licen[sc]e" + _V + r" 2(?: 0)?"),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e"),
    ("lgpl-3.0", "lgpl", r"lgpl v?3(?: 0)?(?: or later| only)?"),
    ("lgpl-2.1", "lgpl", r"lgpl v?2 1(?: or later| only)?"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3"),
    ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2(?: 1)?"),
    ("lgpl", "lgpl", r"gnu lgpl"),
    ("gpl-3.0-or-later", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 3(?: 0)? or(?: at your option)? any later version"),
    ("gpl-3.0-only", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 3(?: 0)? only"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 3(?: 0)?"),
    ("gpl-3.0", "general", r"version 3 of the (?:gnu )?general public licen[sc]e"),
    ("gpl-2.0-or-later", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 2(?: 0)? or(?: at your option)? any later version"),
    ("gpl-2.0-only", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 2(?: 0)? only"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 2(?: 0)?"),
    ("gpl-2.0", "general", r"version 2 of the (?:gnu )?general public licen[sc]e"),
    ("gpl-1.0", "general", r"(?:gnu )?general public licen[sc]e" + _V + r" 1(?: 0)?"),
    ("gpl-unversioned", "general", r"gnu general public licen[sc]e"),
    ("gpl-3.0", "gpl", r"gpl v?3(?: 0)?(?: or later| only)?"),
    ("gpl-2.0", "gpl", r"gpl v?2(?: 0)?(?: or later| only)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-unversioned", "gpl", r"gnu gpl"),
    ("classpath-exception", "classpath", r"(?:with )?(?:the )?classpath exception"),
    ("gcc-exception", "runtime", r"gcc runtime library exception"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[sc]e" + _V + r" 1 3"),
    ("gfdl-1.2", "documentation", r"(?:gnu )?free documentation licen[sc]e" + _V + r" 1 2"),
    ("gfdl-1.1", "documentation", r"(?:gnu )?free documentation licen[sc]e" + _V + r" 1 1"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: v?1 [123])?"),
    # Creative Commons, short forms
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4(?: 0)?(?: international)?"),
    ("cc-by-nc-sa-3.0", "cc", r"cc by nc sa 3(?: 0)?(?: unported)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [12] [05])?"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4(?: 0)?(?: international)?"),
    ("cc-by-nc-nd-3.0", "cc", r"cc by nc nd 3(?: 0)?(?: unported)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [12] [05])?"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4(?: 0)?(?: international)?"),
    ("cc-by-nc-3.0", "cc", r"cc by nc 3(?: 0)?(?: unported)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [12] [05])?"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4(?: 0)?(?: international)?"),
    ("cc-by-nd-3.0", "cc", r"cc by nd 3(?: 0)?(?: unported)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [12] [05])?"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4(?: 0)?(?: international)?"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3(?: 0)?(?: unported)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [12] [05])?"),
    ("cc-by-4.0", "cc", r"cc by 4(?: 0)?(?: international)?"),
    ("cc-by-3.0", "cc", r"cc by 3(?: 0)?(?: unported)?"),
    ("cc-by-2.0", "cc", r"cc by 2 [05]"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "zero", r"(?:creative commons|cc) zero(?: v?1 0)?(?: universal)?"),
    # Creative Commons, full names
    ("cc-by-nc-sa", "noncommercial", r"attribution noncommercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd", "noncommercial", r"attribution noncommercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc", "noncommercial", r"attribution noncommercial(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa", "commercial", r"attribution non commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc-nd", "commercial", r"attribution non commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by-nc", "commercial", r"attribution non commercial(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-sa", "attribution", r"attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[sc]e)?"),
    ("cc-by-nd", "attribution", r"attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-4.0", "attribution", r"creative commons attribution 4 0(?: international)?(?: public)?(?: licen[sc]e)?"),
    ("cc-by-3.0", "attribution", r"creative commons attribution 3 0(?: unported)?(?: licen[sc]e)?"),
    ("cc-by-full", "attribution", r"creative commons attribution(?: licen[sc]e)?"),
    ("cc-sampling", "sampling", r"(?:creative commons )?(?:noncommercial )?sampling plus(?: 1 0)?"),
    ("cc-public-domain", "dedication", r"(?:creative commons )?public domain dedication"),
    ("cc-unspecified", "commons", r"creative commons licen[sc]e"),
    # Apache
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e" + _V + r" 2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e" + _V + r" 1 1"),
    ("apache-1.0", "apache", r"apache(?: software)? licen[sc]e" + _V + r" 1 0"),
    ("apache-2.0", "apache", r"apache v?2(?: 0)?(?: licen[sc]ed?)?"),
    ("apache", "apache", r"apache(?: software| public)? licen[sc]e"),
    ("apache-2.0", "express", r"without warranties or conditions of any kind either express or implied see the licen[sc]e"),
    # MIT, X11, ISC and close relatives
    ("mit-0", "attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("mit-modern", "modern", r"mit licen[sc]e modern variant"),
    ("mit", "mit", r"(?:the )?mit(?: x11)? licen[sc]ed?"),
    ("mit", "mit", r"licen[sc]ed under (?:the )?(?:terms of (?:the )?)?mit(?: licen[sc]e)?"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-notice", "substantial", r"shall be included in all copies or substantial portions of the software"),
    ("expat", "expat", r"(?:the )?expat licen[sc]e"),
    ("x11", "x11", r"(?:the )?x11 licen[sc]e"),
    ("x11", "consortium", r"x consortium licen[sc]e"),
    ("isc", "isc", r"(?:the )?isc licen[sc]e"),
    ("isc", "modify", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("ntp", "ntp", r"(?:the )?ntp licen[sc]e"),
    ("curl", "curl", r"(?:the )?curl licen[sc]e"),
    # BSD
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause(?: licen[sc]e)?"),
    ("bsd-3-clause-clear", "clear", r"bsd 3 clause clear(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: new or revised)?(?: licen[sc]e)?"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: simplified)?(?: licen[sc]e)?"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("0bsd", "0bsd", r"(?:the )?0bsd(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"(?:the )?bsd(?: style)? licen[sc]ed?"),
    # Mozilla and other file-level copyleft
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e" + _V + r" 2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e" + _V + r" 1 1"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[sc]e" + _V + r" 1 0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-2.0", "mpl", r"mpl v?2(?: 0)?"),
    ("mpl-1.1", "mpl", r"mpl v?1 1"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e" + _V + r" 2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e" + _V + r" 1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e(?: v?1 0)?"),
    ("epl", "epl", r"epl v?[12] 0"),
    ("cddl-1.1", "cddl", r"cddl v?1 1"),
    ("cddl-1.0", "cddl", r"cddl(?: v?1 0)?"),
    ("cddl", "distribution", r"common development and distribution licen[sc]e(?: version)?(?: 1 [01])?"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?: version)?(?: 1 0)?"),
    ("cpal-1.0", "attribution", r"common public attribution licen[sc]e(?: version)?(?: 1 0)?"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e(?: version)?(?: 1 0)?"),
    ("apsl-2.0", "apple", r"apple public source licen[sc]e(?: version)?(?: [12] [012])?"),
    ("spl-1.0", "sun", r"sun public licen[sc]e(?: version)?(?: 1 0)?"),
    ("sissl", "industry", r"sun industry standards source licen[sc]e"),
    ("npl", "netscape", r"netscape public licen[sc]e(?: version)?(?: 1 [01])?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ms-lpl", "microsoft", r"microsoft limited public licen[sc]e"),
    ("ms-pl", "ms", r"ms pl"),
    ("ms-rl", "ms", r"ms rl"),
    ("eupl-1.2", "european", r"european union public licen[sc]e" + _V + r" 1 2"),
    ("eupl-1.1", "european", r"european union public licen[sc]e" + _V + r" 1 1"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("eupl", "eupl", r"eupl(?: v?1 [012])?"),
    ("cecill-b", "cecill", r"cecill b(?: licen[sc]e)?"),
    ("cecill-c", "cecill", r"cecill c(?: licen[sc]e)?"),
    ("cecill", "cecill", r"cecill(?: v?[12](?: [01])?)?(?: licen[sc]e)?"),
    ("osl-3.0", "open", r"open software licen[sc]e" + _V + r" 3(?: 0)?"),
    ("osl", "open", r"open software licen[sc]e(?: version)?(?: [12] [01])?"),
    ("afl-3.0", "academic", r"academic free licen[sc]e" + _V + r" 3(?: 0)?"),
    ("afl", "academic", r"academic free licen[sc]e(?: version)?(?: [12] [012])?"),
    ("ecl-2.0", "educational", r"educational community licen[sc]e(?: version)?(?: [12] 0)?"),
    ("rpl-1.5", "reciprocal", r"reciprocal public licen[sc]e(?: version)?(?: 1 [15])?"),
    ("qpl-1.0", "qpl", r"qpl(?: v?1 0)?"),
    ("qpl-1.0", "public", r"q public licen[sc]e(?: version)?(?: 1 0)?"),
    ("upl-1.0", "universal", r"universal permissive licen[sc]e(?: v?1 0)?"),
    ("mulan-psl-2.0", "mulan", r"mulan permissive software licen[sc]e(?: v?[12](?: 0)?)?"),
    # Language and project licenses
    ("psf-2.0", "python", r"python software foundation licen[sc]e(?: version)?(?: 2(?: 0)?)?"),
    ("python-2.0", "python", r"python licen[sc]e(?: 2 0)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: version)?(?: 3 01?)?"),
    ("ruby", "ruby", r"ruby(?: s)? licen[sc]e"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e" + _V + r" 2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e" + _V + r" 1(?: 0)?"),
    ("artistic", "artistic", r"(?:the )?(?:clarified )?artistic licen[sc]e"),
    ("perl", "perl", r"same terms as perl(?: itself)?"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("ssleay", "ssleay", r"(?:original )?ssleay licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("libpng", "libpng", r"libpng licen[sc]e(?: version)?(?: 2)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("ftl", "freetype", r"freetype(?: project)? licen[sc]e"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("unicode-dfs", "unicode", r"unicode(?: data files and software)? licen[sc]e(?: agreement)?"),
    ("w3c", "w3c", r"w3c software(?: and document)? (?:notice and )?licen[sc]e"),
    ("ijg", "jpeg", r"independent jpeg group licen[sc]e"),
    ("tcl", "tcl", r"tcl(?: tk)? licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e(?: version)?(?: 1 [0-3][ac]?)?"),
    ("lppl", "lppl", r"lppl(?: v?1 [0-3][ac]?)?"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?: version)?(?: 1 [01])?"),
    ("ofl-1.1", "font", r"open font licen[sc]e(?: version)?(?: 1 [01])?"),
    ("bitstream-vera", "bitstream", r"bitstream vera(?: fonts?)? (?:copyright|licen[sc]e)"),
    # Public domain and equivalents
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", r"(?:the )?wtfpl(?: version 2)?"),
    ("wtfpl", "fuck", r"do what the fuck you want to public licen[sc]e"),
    ("public-domain", "domain", r"(?:released|placed|dedicated)(?: in| into| to) the public domain"),
    ("public-domain", "domain", r"(?:is|are) in the public domain"),
    ("pddl-1.0", "dedication", r"open data commons public domain dedication and licen[sc]e"),
    # Data and model licenses
    ("odbl-1.0", "database", r"open (?:data commons )?(?:open )?database licen[sc]e(?: v?1 0)?"),
    ("odbl-1.0", "odbl", r"odbl(?: v?1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e(?: v?1 0)?"),
    ("odc-by-1.0", "odc", r"odc by(?: v?1 0)?"),
    ("cdla-permissive", "community", r"community data licen[sc]e agreement permissive(?: [12] 0)?"),
    ("cdla-sharing", "community", r"community data licen[sc]e agreement sharing(?: 1 0)?"),
    ("ogl-uk", "government", r"open government licen[sc]e(?: v?[123] 0)?"),
    ("etalab", "etalab", r"(?:open licen[sc]e|licence ouverte) etalab"),
    ("openrail", "rail", r"(?:creativeml )?open rail(?: m| s| d)?(?: licen[sc]e)?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m| s)?(?: licen[sc]e)?"),
    # Source-available and commercial terms
    ("busl-1.1", "business", r"business source licen[sc]e(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server", r"server side public licen[sc]e(?: version)?(?: 1)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: version)?(?: 2(?: 0)?)?"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict) licen[sc]e"),
    ("commons-clause", "clause", r"commons clause(?: licen[sc]e condition)?"),
    ("confluent", "confluent", r"confluent community licen[sc]e"),
    ("json", "evil", r"(?:the )?software shall be used for good not evil"),
    ("beerware", "beer", r"(?:the )?beer ware licen[sc]e"),
    ("eula", "end", r"end user licen[sc]e agreement"),
    ("proprietary", "proprietary", r"proprietary(?: and confidential| software| licen[sc]e)"),
    ("no-redistribution", "prohibited", r"(?:unauthori[sz]ed )?(?:copying|reproduction|redistribution|distribution) (?:of this \w+ )?is (?:strictly )?prohibited"),
    ("by-permission", "permission", r"(?:used|reprinted|reproduced) (?:with|by) permission"),
    ("non-commercial", "commercial", r"for non commercial (?:use|purposes) only"),
    # General notices
    ("spdx", "spdx", r"spdx licen[sc]e identifier"),
    ("copyright-notice", "copyright", r"copyright(?: c)? (?:19|20)\d\d(?: (?:19|20)\d\d)*"),
    ("license-mention", "under", r"(?:licen[sc]ed|released|distributed|published|available) under(?: the)?(?: terms of)?"),
]
