"""Signature rules for licences, in order of trust.

Rules are regular expressions over a text's words in lower case with one space
between two, so "Apache-2.0" reads "apache 2 0".  Each has keywords: every
match contains at least one of them as a whole word.
"""

from __future__ import annotations

#: The phrases that always count: label and phrase.
PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}

#: identifier | keywords | how texts name the licence
NAMES = r"""
0BSD | bsd | (?:bsd zero clause|zero clause bsd)(?: license)?
AFL-3.0 | academic | academic free license(?: (?:v|version )?3(?: 0)?)?
AGPL-3.0 | affero | (?:gnu )?affero general public license(?: (?:v|version )?3(?: 0)?)?(?: or later| only)?
Apache-1.1 | apache | apache (?:software )?license (?:v|version )?1 1
Apache-2.0 | apache | (?:the )?apache (?:software )?license (?:v|version )?2(?: 0)?
APSL-2.0 | apple | apple public source license(?: (?:v|version )?2(?: 0)?)?
Artistic-1.0 | artistic | artistic license (?:v|version )?1(?: 0)?
Artistic-2.0 | artistic | artistic license (?:v|version )?2(?: 0)?
Beerware | beer beerware | beer ?ware license
BlueOak-1.0.0 | oak | blue oak model license(?: 1 0 0)?
BSD-2-Clause | bsd freebsd | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?
BSD-3-Clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?
BSD-4-Clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?
BSL-1.0 | boost | boost software license(?: (?:v|version )?1(?: 0)?)?
BUSL-1.1 | business | business source license(?: (?:v|version )?1(?: 1)?)?
CC0-1.0 | cc0 | (?:creative commons )?cc0(?: (?:v|version )?1(?: 0)?)?(?: universal)?
CC-BY-4.0 | cc creative | (?:cc by|creative commons attribution)(?: license)?(?: (?:v|version )?4 0)(?: international)?
CC-BY-3.0 | cc creative | (?:cc by|creative commons attribution by)(?: (?:v|version )?3 0)(?: unported)?
CC-BY-NC-4.0 | nc | cc by nc(?: (?:v|version )?4 0)?
CC-BY-NC-ND-4.0 | nd | cc by nc nd(?: (?:v|version )?4 0)?
CC-BY-NC-SA-4.0 | sa | cc by nc sa(?: (?:v|version )?4 0)?
CC-BY-ND-4.0 | nd | cc by nd(?: (?:v|version )?4 0)?
CC-BY-SA-4.0 | sa | cc by sa(?: (?:v|version )?4 0)?
CC-BY-NC-4.0 | noncommercial | creative commons attribution noncommercial(?: 4 0)?(?: international)?
CC-BY-SA-4.0 | sharealike | creative commons attribution sharealike(?: 4 0)?(?: international)?
CC-BY-ND-4.0 | noderivatives | creative commons attribution noderivatives(?: 4 0)?(?: international)?
CDDL-1.0 | distribution | common development and distribution license(?: (?:v|version )?1(?: 0)?)?
CECILL-2.1 | cecill | (?:licence )?cecill(?: (?:v|version )?2 1)?
CPL-1.0 | common | common public license(?: (?:v|version )?1(?: 0)?)?
ECL-2.0 | educational | educational community license(?: (?:v|version )?2(?: 0)?)?
EPL-1.0 | eclipse | eclipse public license (?:v|version )?1(?: 0)?
EPL-2.0 | eclipse | eclipse public license (?:v|version )?2(?: 0)?
EUPL-1.2 | european | european union public licen[cs]e(?: (?:v|version )?1 2)?
FTL | freetype | freetype (?:project )?license
GFDL-1.3 | documentation | (?:gnu )?free documentation license(?: (?:v|version )?1 3)?
GPL-2.0 | gpl gplv2 gpl2 | (?:gpl ?v?2|gpl (?:v|version) 2)(?: 0)?(?: or later| only)?
GPL-3.0 | gpl gplv3 gpl3 | (?:gpl ?v?3|gpl (?:v|version) 3)(?: 0)?(?: or later| only)?
GPL-2.0 | general | gnu general public license (?:v|version )?2(?: 0)?
GPL-3.0 | general | gnu general public license (?:v|version )?3(?: 0)?
HPND | historical | historical permission notice and disclaimer
ICU | icu | icu license
IPL-1.0 | ibm | ibm public license(?: (?:v|version )?1(?: 0)?)?
ISC | isc | isc license
JSON | json | json license
LGPL-2.1 | lesser | (?:gnu )?lesser general public license (?:v|version )?2 1
LGPL-3.0 | lesser | (?:gnu )?lesser general public license (?:v|version )?3(?: 0)?
LGPL-2.0 | library | gnu library general public license
LPPL-1.3c | latex | latex project public license(?: (?:v|version )?1 3c?)?
MIT | mit expat x11 | (?:the )?(?:mit|expat|x11) license
MIT-0 | mit | mit no attribution(?: license)?
MPL-1.1 | mozilla | mozilla public license (?:v|version )?1 1
MPL-2.0 | mozilla | mozilla public license (?:v|version )?2(?: 0)?
MS-PL | microsoft | microsoft public license
MS-RL | microsoft | microsoft reciprocal license
MulanPSL-2.0 | mulan | mulan permissive software license(?: v2)?
NCSA | ncsa | (?:university of illinois )?ncsa (?:open source )?license
ODbL-1.0 | database | open (?:data commons open )?database license(?: (?:v|version )?1(?: 0)?)?
OFL-1.1 | font | (?:sil )?open font license(?: (?:v|version )?1 1)?
OpenSSL | openssl | openssl license
OSL-3.0 | open | open software license(?: (?:v|version )?3(?: 0)?)?
PDDL-1.0 | dedication | public domain dedication and license
PHP-3.01 | php | php license(?: (?:v|version )?3 01)?
PostgreSQL | postgresql | postgresql licen[cs]e
PSF-2.0 | python | python software foundation license(?: (?:v|version )?2(?: 0)?)?
QPL-1.0 | q | q public license(?: (?:v|version )?1(?: 0)?)?
Ruby | ruby | ruby license
SSPL-1.0 | server | server side public license(?: (?:v|version )?1(?: 0)?)?
Unicode-DFS-2016 | unicode | unicode (?:data files and software )?license
Unlicense | unlicense | (?:the )?unlicense
UPL-1.0 | universal | universal permissive license(?: (?:v|version )?1(?: 0)?)?
Vim | vim | vim license
W3C | w3c | w3c software (?:notice and |and document )?license
WTFPL | wtfpl | wtfpl
Zlib | zlib | zlib(?: libpng)? license
ZPL-2.1 | zope | zope public license(?: (?:v|version )?2 1)?
proprietary | rights | all rights reserved
"""

#: identifier | keywords | short names, and names of a family without a version
SHORT_NAMES = r"""
AGPL | agpl | (?:gnu )?agpl
AGPL-3.0 | agpl agplv3 agpl3 | (?:gnu )?(?:agpl ?v?3|agpl (?:v|version) 3)(?: 0)?(?: or later| only)?
AFL-3.0 | afl | afl (?:v|version )?3 0
Apache-1.1 | apache | apache 1 1
Apache-2.0 | apache | apache (?:v|version )?2 0
Apache-2.0 | apache2 apachev2 asl apl | (?:apache2|apachev2|asl 2 0|apl 2 0)(?: license)?
Apache-2.0 | apache | apache licen[cs]ed
Apache-2.0 | apache | apache 2 licen[cs]ed?
BSD | bsd | bsd licen[cs]ed?
BSD | bsd | bsd style licen[cs]e
BSD | berkeley | berkeley software distribution licen[cs]e
BSD-2-Clause | bsd2 | bsd2(?: clause)?
BSD-3-Clause | bsd3 | bsd3(?: clause)?
BSL-1.0 | boost | boost licen[cs]e(?: 1 0)?
BUSL-1.1 | busl | busl(?: 1 1)?
CC-BY-2.0 | cc creative | (?:cc by|creative commons attribution) 2 0(?: generic)?
CC-BY-2.5 | cc creative | (?:cc by|creative commons attribution) 2 5(?: generic)?
CC-BY-3.0 | creative | creative commons attribution 3 0(?: unported)?
CC-BY-SA-2.0 | cc | cc by sa 2 0
CC-BY-SA-2.5 | cc | cc by sa 2 5
CC-BY-SA-3.0 | cc | cc by sa 3 0(?: unported)?
CC-BY-SA-3.0 | creative | creative commons attribution share ?alike 3 0(?: unported)?
CC-BY-SA-4.0 | creative | creative commons attribution share alike 4 0(?: international)?
CC-BY-NC-3.0 | cc | cc by nc 3 0(?: unported)?
CC-BY-NC-4.0 | creative | creative commons attribution non commercial 4 0(?: international)?
CC-BY-NC-SA-3.0 | cc | cc by nc sa 3 0(?: unported)?
CC-BY-NC-SA-4.0 | creative | creative commons attribution non ?commercial share ?alike 4 0(?: international)?
CC-BY-NC-ND-3.0 | cc | cc by nc nd 3 0(?: unported)?
CC-BY-NC-ND-4.0 | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?
CC-BY-ND-3.0 | cc | cc by nd 3 0(?: unported)?
CC0-1.0 | zero | creative commons zero(?: (?:v|version )?1 0)?(?: universal)?
CDDL-1.0 | cddl | cddl(?: (?:v|version )?1 0)?
CDDL-1.1 | cddl | cddl (?:v|version )?1 1
Elastic-2.0 | elastic | elastic license (?:v|version )?2(?: 0)?
EPL-1.0 | epl | epl (?:v|version )?1 0
EPL-2.0 | epl | epl (?:v|version )?2 0
EUPL-1.1 | eupl | eupl (?:v|version )?1 1
EUPL-1.2 | eupl | eupl (?:v|version )?1 2
GFDL | gfdl | (?:gnu )?gfdl
GFDL-1.2 | gfdl | gfdl (?:v|version )?1 2
GFDL-1.3 | gfdl | gfdl (?:v|version )?1 3
GPL | gpl | (?:gnu )?gpl(?: licen[cs]ed?)?
GPL | gpl | gpl compatible licen[cs]e
GPL-1.0 | gpl gplv1 | (?:gplv1|gpl (?:v|version )?1(?: 0)?)
GPL-2.0 | gnu | gnu (?:gpl ?v?2|gpl (?:v|version) 2)(?: 0)?(?: or later| only)?
GPL-3.0 | gnu | gnu (?:gpl ?v?3|gpl (?:v|version) 3)(?: 0)?(?: or later| only)?
ISC | isc | isc licen[cs]ed
LGPL | lgpl | (?:gnu )?lgpl(?: licen[cs]ed?)?
LGPL | lesser | (?:gnu )?lesser general public license
LGPL-2.0 | lgpl | (?:gnu )?lgpl (?:v|version )?2(?: 0)?(?: or later| only)?
LGPL-2.1 | lgpl lgplv2 | (?:gnu )?(?:lgplv2 1|lgpl (?:v|version )?2 1)(?: or later| only)?
LGPL-3.0 | lgpl lgplv3 lgpl3 | (?:gnu )?(?:lgpl ?v?3|lgpl (?:v|version) 3)(?: 0)?(?: or later| only)?
MIT | mit | mit licen[cs]ed
MIT | mit | mit style licen[cs]e
MIT | mit | mit licence
MIT | mit | mit x11(?: licen[cs]e)?
MPL | mpl | mpl licen[cs]ed?
MPL-1.0 | mpl | mpl (?:v|version )?1 0
MPL-1.1 | mpl | mpl (?:v|version )?1 1
MPL-2.0 | mpl mplv2 mpl2 | (?:mpl ?v?2|mpl (?:v|version) 2)(?: 0)?
MS-PL | ms | ms pl
ODbL-1.0 | odbl | odbl(?: (?:v|version )?1 0)?
OFL-1.1 | ofl | (?:sil )?ofl(?: (?:v|version )?1 1)?
OpenRAIL | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: license)?
PSF-2.0 | psf | psf licen[cs]e
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
SSPL-1.0 | sspl | sspl(?: (?:v|version )?1(?: 0)?)?
"""

#: identifier | keywords | how package metadata and notices declare the licence
DECLARATIONS = r"""
0BSD | 0bsd | licen[cs]e 0bsd
AGPL-3.0 | agpl agplv3 | licen[cs]e (?:agplv3|agpl 3 0)(?: or later| only)?
AGPL-3.0 | osi | license osi approved gnu affero general public license v3
Apache-2.0 | apache | licen[cs]e apache(?: license)?(?: version)? 2(?: 0)?
Apache-2.0 | osi | license osi approved apache software license
Apache-2.0 | apache | (?:licensed|released|distributed|available) under (?:the )?apache(?: license)?(?: version)? 2(?: 0)?
Artistic-2.0 | artistic | licen[cs]e artistic 2 0
BSD | bsd | licen[cs]e bsd(?: licen[cs]e)?
BSD | osi | license osi approved bsd license
BSD | bsd | (?:licensed|released|distributed|available) under (?:the |a )?bsd(?: style)?(?: licen[cs]e)?
BSD-2-Clause | bsd | licen[cs]e bsd 2 clause
BSD-3-Clause | bsd | licen[cs]e bsd 3 clause
BSD-3-Clause | bsd | (?:licensed|released|distributed|available) under (?:the )?(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[cs]e)?
BSL-1.0 | bsl | licen[cs]e bsl 1 0
BSL-1.0 | osi | license osi approved boost software license 1 0
CC0-1.0 | cc0 | licen[cs]e cc0 1 0
CC0-1.0 | cc0 | license cc0 1 0 universal cc0 1 0 public domain dedication
CC-BY-4.0 | cc | licen[cs]e cc by 4 0
CC-BY-4.0 | creativecommons | creativecommons org licenses by 4 0
CC-BY-3.0 | creativecommons | creativecommons org licenses by 3 0
CC-BY-SA-4.0 | cc | licen[cs]e cc by sa 4 0
CC-BY-SA-4.0 | creativecommons | creativecommons org licenses by sa 4 0
CC-BY-SA-3.0 | creativecommons | creativecommons org licenses by sa 3 0
CC-BY-NC-4.0 | creativecommons | creativecommons org licenses by nc 4 0
CC-BY-NC-SA-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
CC-BY-NC-ND-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
CC-BY-ND-4.0 | creativecommons | creativecommons org licenses by nd 4 0
CC0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
EPL-2.0 | epl | licen[cs]e epl 2 0
EPL-2.0 | osi | license osi approved eclipse public license 2 0 epl 2 0
EUPL-1.2 | osi | license osi approved european union public licence 1 2 eupl 1 2
GPL | gpl | licen[cs]e gpl
GPL | osi | license osi approved gnu general public license gpl
GPL-2.0 | gpl gplv2 | licen[cs]e (?:gplv2|gpl 2(?: 0)?)(?: or later| only)?
GPL-2.0 | osi | license osi approved gnu general public license v2(?: or later)?(?: gplv2)?
GPL-2.0 | gnu | gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt)?
GPL-3.0 | gpl gplv3 | licen[cs]e (?:gplv3|gpl 3(?: 0)?)(?: or later| only)?
GPL-3.0 | osi | license osi approved gnu general public license v3(?: or later)?(?: gplv3)?
GPL-3.0 | gnu | gnu org licenses gpl 3 0(?: html| txt)?
ISC | isc | licen[cs]e isc(?: licen[cs]e)?
ISC | osi | license osi approved isc license iscl
LGPL-2.1 | lgpl lgplv2 | licen[cs]e (?:lgplv2 1|lgpl 2 1)(?: or later| only)?
LGPL-3.0 | lgpl lgplv3 | licen[cs]e (?:lgplv3|lgpl 3 0)(?: or later| only)?
LGPL-3.0 | osi | license osi approved gnu lesser general public license v3(?: or later)?(?: lgplv3)?
MIT | mit | licen[cs]e mit(?: licen[cs]e)?
MIT | osi | license osi approved mit license
MIT | mit | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
MIT-0 | mit | licen[cs]e mit 0
MPL-2.0 | mpl | licen[cs]e mpl 2 0
MPL-2.0 | osi | license osi approved mozilla public license 2 0(?: mpl 2 0)?
MPL-2.0 | mozilla | mozilla org mpl 2 0
PSF-2.0 | osi | license osi approved python software foundation license
Unlicense | unlicense | licen[cs]e (?:the )?unlicense
Unlicense | osi | license osi approved the unlicense unlicense
WTFPL | wtfpl | licen[cs]e wtfpl
Zlib | zlib | licen[cs]e zlib
Zlib | osi | license osi approved zlib libpng license
Apache-2.0 | apache | apache org licenses license 2 0(?: html| txt)?
proprietary | proprietary | licen[cs]e (?:other )?proprietary(?: license)?
proprietary | unlicensed | licen[cs]e unlicensed
"""

#: identifier | keywords | sentences from the licence's own text or its notice
CLAUSES = r"""
AGPL-3.0 | remotely | interacting with it remotely through a computer network
Apache-2.0 | compliance | you may not use this file except in compliance with the license
Apache-2.0 | warranties | on an as is basis without warranties or conditions of any kind
Artistic-2.0 | copyright | copyright holder maintains some artistic control
BSD-2-Clause | redistributions | redistributions of source code must retain the above copyright notice
BSD-3-Clause | endorse | may be used to endorse or promote products derived from this software
BSD-4-Clause | advertising | all advertising materials mentioning features or use of this software
BSL-1.0 | machine | machine executable object code generated by a source language processor
CC0-1.0 | waive | waive all copyright and related or neighboring rights
CDDL-1.0 | subject | subject to the terms of the common development and distribution license
GPL-2.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2
GPL-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
ISC | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
JSON | evil | the software shall be used for good not evil
LGPL-2.1 | lesser | under the terms of the gnu lesser general public license
MIT | granted | permission is hereby granted free of charge to any person obtaining a copy
MIT | substantial | shall be included in all copies or substantial portions of the software
MPL-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license
OFL-1.1 | font | this font software is licensed under the sil open font license
Unlicense | unencumbered | free and unencumbered software released into the public domain
WTFPL | fuck | do what the fuck you want to
Zlib | misrepresented | the origin of this software must not be misrepresented
proprietary | confidential | confidential and proprietary information
proprietary | prohibited | unauthorized copying of this file via any medium is strictly prohibited
AGPL-3.0 | cooperation | specifically designed to ensure cooperation with the community in the case of network server software
AGPL-3.0 | affero | you should have received a copy of the gnu affero general public license
Apache-2.0 | apache | licensed to the apache software foundation asf under one or more contributor license agreements
Apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
Apache-2.0 | prominent | you must cause any modified files to carry prominent notices stating that you changed the files
Beerware | beer | you can buy me a beer in return
BSD-2-Clause | redistributions | redistributions in binary form must reproduce the above copyright notice
BSD-2-Clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
BSD-2-Clause | holders | this software is provided by the copyright holders and contributors as is
BSD-3-Clause | neither | neither the name of the copyright holder nor the names of its contributors
BSL-1.0 | boost | distributed under the boost software license version 1 0
BSL-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy
BUSL-1.1 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
CC0-1.0 | waived | has waived all copyright and related or neighboring rights
CECILL-2.1 | cecill | this software is governed by the cecill license under french law
EPL-1.0 | eclipse | made available under the terms of the eclipse public license v1 0
EPL-2.0 | eclipse | made available under the terms of the eclipse public license (?:v )?2 0
GFDL-1.3 | documentation | under the terms of the gnu free documentation license version 1 3
GPL | received | you should have received a copy of the gnu general public license
GPL-2.0 | freedom | the licenses for most software are designed to take away your freedom to share and change it
GPL-2.0 | gnu | under the terms of the gnu general public license version 2 as published by the free software foundation
GPL-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
GPL-3.0 | propagation | to convey a work means any kind of propagation that enables other parties to make or receive copies
ISC | disclaims | the software is provided as is and the author disclaims all warranties with regard to this software
LGPL | lesser | you should have received a copy of the gnu lesser general public license
LGPL-3.0 | incorporates | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
MIT | sublicense | to use copy modify merge publish distribute sublicense and or sell copies of the software
MIT | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
MPL-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
MPL-2.0 | mpl | if a copy of the mpl was not distributed with this file you can obtain one at
NCSA | deal | to deal with the software without restriction
OFL-1.1 | collaborative | to stimulate worldwide development of collaborative font projects
OpenSSL | openssl | this product includes software developed by the openssl project
PHP-3.01 | php | this product includes php software freely available from
PostgreSQL | agreement | for any purpose without fee and without a written agreement is hereby granted
PSF-2.0 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license
SSPL-1.0 | functionality | if you make the functionality of the program or a modified version available to third parties as a service
Unlicense | compile | anyone is free to copy modify publish use compile sell or distribute this software
Zlib | altered | altered source versions must be plainly marked as such
Zlib | altered | this notice may not be removed or altered from any source distribution
proprietary | reproduced | no part of this (?:work|publication|document) may be reproduced
"""


def signatures() -> list[tuple[str, int, str, str, float]]:
    """All rules as ``(label, priority, keywords, pattern, confidence)``, most trusted first.

    A declared identifier (SPDX tag, licence page, package metadata or notice) outranks licence text,
    which outranks a mere name; the fixed phrases come last.
    """
    rows = [[[x.strip() for x in line.split(" | ")] for line in table.strip().splitlines()] for table in (NAMES, SHORT_NAMES, DECLARATIONS, CLAUSES)]
    named, short, declared, clauses = rows
    tags, pages = [], []
    for label in sorted({label for label, _, _ in named} - {"proprietary"}):
        spoken = " ".join("".join(c if c.isalnum() else " " for c in label.lower()).split())
        tags.append((label, 3, "spdx", f"spdx license identifier {spoken}(?: or later| only)?", 1.0))
        pages.append((label, 3, "licenses", f"(?:spdx|opensource) org licenses {spoken}(?: html)?", 0.95))
    return [
        *tags, *pages,
        *[(label, 3, keywords, pattern, 0.9) for label, keywords, pattern in declared],
        *[(label, 2, keywords, pattern, 0.9) for label, keywords, pattern in clauses],
        *[(label, 1, keywords, pattern, 0.8) for label, keywords, pattern in named + short],
        *[(label, 0, phrase.split()[-1], phrase, 0.6) for label, phrase in PHRASES.items()],
    ]
