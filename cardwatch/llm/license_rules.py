"""Signatures of software, data and content licences.

They match texts in lower case, whose words are runs of letters and digits with one space between them
("CC BY-SA 4.0" reads "cc by sa 4 0").  A signature is tried only where its keyword occurs.  Kinds are
in order of priority: a match inside another one of the same or an earlier kind doesn't count.
"""

from __future__ import annotations

#: (label, keyword, regular expression) for each kind.
TAGS = [
    ("agpl-3.0-only", "spdx", r"spdx license identifier agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", r"spdx license identifier agpl 3 0 or later"),
    ("apache-2.0", "spdx", r"spdx license identifier apache 2 0"),
    ("artistic-2.0", "spdx", r"spdx license identifier artistic 2 0"),
    ("bsd-2-clause", "spdx", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx", r"spdx license identifier bsd 3 clause"),
    ("bsl-1.0", "spdx", r"spdx license identifier bsl 1 0"),
    ("cc-by-4.0", "spdx", r"spdx license identifier cc by 4 0"),
    ("cc-by-sa-4.0", "spdx", r"spdx license identifier cc by sa 4 0"),
    ("cc0-1.0", "spdx", r"spdx license identifier cc0 1 0"),
    ("epl-2.0", "spdx", r"spdx license identifier epl 2 0"),
    ("gpl-2.0-only", "spdx", r"spdx license identifier gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", r"spdx license identifier gpl 2 0 or later"),
    ("gpl-3.0-only", "spdx", r"spdx license identifier gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", r"spdx license identifier gpl 3 0 or later"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("lgpl-2.1-only", "spdx", r"spdx license identifier lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", r"spdx license identifier lgpl 2 1 or later"),
    ("lgpl-3.0-or-later", "spdx", r"spdx license identifier lgpl 3 0 or later"),
    ("mit", "spdx", r"spdx license identifier mit"),
    ("mpl-2.0", "spdx", r"spdx license identifier mpl 2 0"),
    ("unlicense", "spdx", r"spdx license identifier unlicense"),
    ("zlib", "spdx", r"spdx license identifier zlib"),
]

VERSIONS = [
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e (?:version |v ?)?3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", r"gnu affero general public licen[sc]e (?:\S+ ){0,12}either version 3 (?:\S+ ){0,8}any later version"),
    ("gpl-1.0", "gnu", r"gnu general public licen[sc]e (?:version |v ?)1(?: 0)?"),
    ("gpl-2.0", "gnu", r"gnu (?:general public licen[sc]e|gpl) (?:version |v ?)?2(?: 0)?"),
    ("gpl-2.0", "gpl", r"gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-2.0-or-later", "gnu", r"gnu general public licen[sc]e (?:\S+ ){0,12}either version 2 (?:\S+ ){0,8}any later version"),
    ("gpl-2.0-or-later", "gpl", r"gpl ?(?:version |v ?)?2(?: 0)? or later"),
    ("gpl-3.0", "gnu", r"gnu (?:general public licen[sc]e|gpl) (?:version |v ?)?3(?: 0)?"),
    ("gpl-3.0", "gpl", r"gpl ?(?:version |v ?)?3(?: 0)?"),
    ("gpl-3.0-or-later", "gnu", r"gnu general public licen[sc]e (?:\S+ ){0,12}either version 3 (?:\S+ ){0,8}any later version"),
    ("gpl-3.0-or-later", "gpl", r"gpl ?(?:version |v ?)?3(?: 0)? or later"),
    ("lgpl-2.0", "gnu", r"gnu library general public licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("lgpl-2.1", "gnu", r"gnu lesser general public licen[sc]e (?:version |v ?)?2 1"),
    ("lgpl-2.1", "lgpl", r"lgpl ?(?:version |v ?)?2 1"),
    ("lgpl-2.1-or-later", "gnu", r"gnu lesser general public licen[sc]e (?:\S+ ){0,12}either version 2 1 (?:\S+ ){0,8}any later version"),
    ("lgpl-3.0", "gnu", r"gnu lesser general public licen[sc]e (?:version |v ?)?3(?: 0)?"),
    ("lgpl-3.0", "lgpl", r"lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("gfdl-1.1", "gnu", r"gnu free documentation licen[sc]e (?:version |v ?)?1 1"),
    ("gfdl-1.2", "gnu", r"gnu free documentation licen[sc]e (?:version |v ?)?1 2"),
    ("gfdl-1.3", "gnu", r"gnu free documentation licen[sc]e (?:version |v ?)?1 3"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 0"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache (?:v ?)?2 0"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e (?:version |v ?)?1 0"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e (?:version |v ?)?2 0"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)(?: licen[sc]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e (?:version |v ?)?1 0"),
    ("busl-1.1", "business", r"business source licen[sc]e (?:version |v ?)?1 1"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e (?:version |v ?)?1(?: 0)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("cddl-1.0", "cddl", r"cddl ?(?:version |v ?)?1 0"),
    ("cddl-1.0", "common dev", r"common development and distribution licen[sc]e (?:cddl )?(?:version |v ?)?1 0"),
    ("cddl-1.1", "common dev", r"common development and distribution licen[sc]e (?:cddl )?(?:version |v ?)?1 1"),
    ("cecill-2.1", "cecill", r"cecill (?:free software licen[sc]e )?(?:agreement )?(?:version |v ?)?2 1"),
    ("cecill-b", "cecill", r"cecill b(?: licen[sc]e)?"),
    ("cecill-c", "cecill", r"cecill c(?: licen[sc]e)?"),
    ("cpl-1.0", "common public", r"common public licen[sc]e (?:version |v ?)?1 0"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (?:version |v ?)?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (?:version |v ?)?2 0"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e (?:version |v ?)?1 0"),
    ("eupl-1.1", "european union", r"european union public licen[sc]e (?:eupl )?(?:version |v ?)?1 1"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e (?:eupl )?(?:version |v ?)?1 2"),
    ("eupl-1.2", "eupl", r"eupl ?(?:version |v ?)?1 2"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[sc]e (?:version |v ?)?1 0"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (?:version |v ?)?2 0"),
    ("mpl-2.0", "mpl", r"mpl ?(?:version |v ?)?2 0"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ofl-1.0", "open font", r"(?:sil )?open font licen[sc]e (?:version |v ?)?1 0"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e (?:version |v ?)?1 1"),
    ("osl-3.0", "open software", r"open software licen[sc]e (?:version |v ?)?3 0"),
    ("afl-3.0", "academic free", r"academic free licen[sc]e (?:version |v ?)?3 0"),
    ("php-3.01", "php", r"php licen[sc]e (?:version |v ?)?3 01"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e (?:version |v ?)?2"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e (?:zpl )?(?:version |v ?)?2 1"),
    ("upl-1.0", "universal", r"universal permissive licen[sc]e (?:version |v ?)?1 0"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:psl|permissive software licen[sc]e) ?(?:version |v ?)?2"),
    ("openrail-m", "openrail", r"(?:creativeml |bigscience )?openrail m"),
    ("cc-by-1.0", "cc by", r"cc by 1 0"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-2.5", "cc by", r"cc by 2 5"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-sa-2.0", "cc by", r"cc by sa 2 0"),
    ("cc-by-sa-2.5", "cc by", r"cc by sa 2 5"),
    ("cc-by-sa-3.0", "cc by", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by", r"cc by sa 4 0"),
    ("cc-by-nd-3.0", "cc by", r"cc by nd 3 0"),
    ("cc-by-nd-4.0", "cc by", r"cc by nd 4 0"),
    ("cc-by-nc-2.0", "cc by", r"cc by nc 2 0"),
    ("cc-by-nc-3.0", "cc by", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by", r"cc by nc 4 0"),
    ("cc-by-nc-sa-2.0", "cc by", r"cc by nc sa 2 0"),
    ("cc-by-nc-sa-3.0", "cc by", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc by", r"cc by nc sa 4 0"),
    ("cc-by-nc-nd-3.0", "cc by", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc by", r"cc by nc nd 4 0"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution 3 0(?: (?:unported|international))?(?: licen[sc]e)?"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution 4 0(?: (?:unported|international))?(?: licen[sc]e)?"),
    ("cc-by-sa-3.0", "creative commons", r"creative commons attribution share ?alike 3 0(?: (?:unported|international))?(?: licen[sc]e)?"),
    ("cc-by-sa-4.0", "creative commons", r"creative commons attribution share ?alike 4 0(?: (?:unported|international))?(?: licen[sc]e)?"),
    ("cc-by-nd-4.0", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s 4 0(?: international)?(?: licen[sc]e)?"),
    ("cc-by-nc-3.0", "creative commons", r"creative commons attribution non ?commercial 3 0(?: unported)?(?: licen[sc]e)?"),
    ("cc-by-nc-4.0", "creative commons", r"creative commons attribution non ?commercial 4 0(?: international)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa-4.0", "creative commons", r"creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd-4.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?(?: licen[sc]e)?"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa-3.0", "creativecommons", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-nc-4.0", "creativecommons", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", r"creativecommons org licenses by nc sa 4 0"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("odbl-1.0", "open data", r"open data commons open database licen[sc]e(?: odbl)?(?: (?:version |v ?)?1 0)?"),
    ("odc-by-1.0", "open data", r"open data commons attribution licen[sc]e(?: (?:version |v ?)?1 0)?"),
    ("pddl-1.0", "open data", r"open data commons public domain dedication(?: and)? licen[sc]e"),
    ("cdla-permissive-2.0", "community data", r"community data licen[sc]e agreement permissive (?:version |v ?)?2 0"),
    ("cdla-permissive-1.0", "community data", r"community data licen[sc]e agreement permissive (?:version |v ?)?1 0"),
    ("cdla-sharing-1.0", "community data", r"community data licen[sc]e agreement sharing (?:version |v ?)?1 0"),
    ("ogl-uk-2.0", "open government", r"open government licen[sc]e (?:version |v ?)?2 0"),
    ("ogl-uk-3.0", "open government", r"open government licen[sc]e (?:version |v ?)?3 0"),
    ("ogl-canada-2.0", "open government", r"open government licen[sc]e canada"),
    ("dl-de-by-2.0", "datenlizenz", r"datenlizenz deutschland namensnennung (?:version )?2 0"),
    ("dl-de-zero-2.0", "datenlizenz", r"datenlizenz deutschland zero (?:version )?2 0"),
    ("etalab-2.0", "licence ouverte", r"licence ouverte (?:open licence )?(?:version |v ?)?2 0"),
]

NOTICES = [
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "above copyright", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:\S+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("apache-2.0", "www apache", r"www apache org licenses license 2 0"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it"),
    ("gpl", "gnu org", r"(?:www )?gnu org licenses gpl(?: \S+)?"),
    ("lgpl", "free software", r"this library is free software you can redistribute it and or modify it"),
    ("lgpl", "gnu org", r"(?:www )?gnu org licenses lgpl(?: \S+)?"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[sc]e(?: (?:v|version) ?2 0)?"),
    ("epl-2.0", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("bsl-1.0", "free of charge", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the", r"do what the fuck you want to public licen[sc]e"),
    ("postgresql", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("ofl-1.1", "open font", r"this font software is licensed under the sil open font licen[sc]e(?: version 1 1)?"),
    ("gfdl", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
    ("cc-by", "creative commons", r"(?:licensed|available|released|distributed) under (?:a |the )?creative commons attribution licen[sc]e"),
    ("ogl-uk", "open government", r"contains public sector information licensed under the open government licen[sc]e"),
    ("all-rights-reserved", "reproduced", r"no part of this (?:publication|book|work|document) may be reproduced"),
    ("all-rights-reserved", "written permission", r"without (?:the )?(?:prior |express )?written permission of the (?:publisher|author|copyright (?:holder|owner))s?"),
    ("non-commercial", "commercial", r"(?:for )?non ?commercial use only"),
    ("non-commercial", "commercial", r"may not be used for commercial purposes"),
    ("public-domain", "public domain", r"(?:dedicated|released|placed) (?:in|to|into) the public domain"),
]

FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl", "agpl", r"agpl"),
    ("gpl", "gnu", r"gnu (?:general )?public licen[sc]e"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public licen[sc]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gfdl", "gnu", r"gnu free documentation licen[sc]e"),
    ("gfdl", "gfdl", r"gfdl"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("artistic", "artistic", r"(?:perl |clarified )?artistic licen[sc]e"),
    ("beerware", "beer", r"beer ?ware licen[sc]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl", "business", r"business source licen[sc]e"),
    ("cc0-1.0", "creative commons", r"creative commons (?:zero|public domain dedication)"),
    ("cddl", "cddl", r"cddl"),
    ("cddl", "common dev", r"common development and distribution licen[sc]e"),
    ("cecill", "cecill", r"cecill(?: licen[sc]e)?"),
    ("cc", "creative commons", r"creative commons(?: licen[sc]e)?"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by", "creative commons", r"creative commons attribution(?: licen[sc]e)?"),
    ("cc-by-nc", "cc by", r"cc by nc"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: licen[sc]e)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa"),
    ("cc-by-nd", "cc by", r"cc by nd"),
    ("cc-by-sa", "cc by", r"cc by sa"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: licen[sc]e)?"),
    ("elastic", "elastic", r"elastic licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("eupl", "european union", r"european union public licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("json", "json", r"json licen[sc]e"),
    ("mit", "mit", r"(?:mit|expat|x11)(?: style)? licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("odbl", "open database", r"open database licen[sc]e"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e"),
    ("ogl-uk", "open government", r"open government licen[sc]e"),
    ("openrail", "openrail", r"openrail"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf", "python", r"python (?:software foundation )?licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("sspl", "server side", r"server side public licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl", "zope", r"zope public licen[sc]e"),
]

HINTS = [
    ("all-rights-reserved", "all rights", r"all rights reserved"),
    ("all-rights-reserved", "alle rechte", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", r"tous droits réservés"),
    ("all-rights-reserved", "todos los derechos", r"todos los derechos reservados"),
    ("open-source", "open source", r"(?:released|available|licensed) (?:as|under an?) open source(?: licen[sc]e)?"),
    ("proprietary", "proprietary", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "end user", r"end user licen[sc]e agreement"),
    ("public-domain", "public domain", r"(?:in|within) the public domain"),
    ("shareware", "shareware", r"shareware"),
    ("freeware", "freeware", r"freeware"),
]

#: Kinds by priority, with how sure a match is to state the text's licence.
KINDS = [(TAGS, 1.0), (VERSIONS, 0.95), (NOTICES, 0.9), (FAMILIES, 0.7), (HINTS, 0.4)]

#: Phrases that count wherever their words stand, whatever the signatures find, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
