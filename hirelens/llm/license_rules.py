"""Signatures of software and content licenses.

A rule is matched against a text's lower-case words, joined by single spaces;
punctuation is gone by then, so ``v2.0`` reads ``v2 0``. Each license has a
pattern for its name, a keyword that is a word of all texts which that pattern
matches, a pattern for its SPDX identifier and one for its address on the web (""
where it has none). Names without a word in common stand in lines of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Phrases that are reported wherever they stand, with their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: label | keyword | name | SPDX identifier | address
LICENSES = r"""
mit | mit | (the )?mit licen[cs]ed?|licensed under (the )?mit | mit | opensource org licenses mit( license)?
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software | |
mit-0 | mit | mit no attribution( license)? | mit 0 | opensource org licenses mit 0
apache-1.1 | apache | apache (software )?licen[cs]e (version |v)?1 1 | apache 1 1 | apache org licenses license 1 1
apache-2 | apache | apache (software )?licen[cs]e (version |v)?2( 0)? | apache 2 0 | apache org licenses license 2 0
bsd-2-clause | bsd | (simplified|freebsd|2 clause) bsd licen[cs]e|bsd 2 clause( licen[cs]e)? | bsd 2 clause | opensource org licenses bsd 2 clause
bsd-3-clause | bsd | (new|revised|modified|3 clause) bsd licen[cs]e|bsd 3 clause( licen[cs]e)? | bsd 3 clause | opensource org licenses bsd 3 clause
bsd-4-clause | bsd | (original|old|4 clause) bsd licen[cs]e | bsd 4 clause | directory fsf org wiki license bsd 4clause
0bsd | bsd | (zero clause|0) bsd licen[cs]e | 0bsd | opensource org licenses 0bsd
isc | isc | isc licen[cs]ed? | isc | opensource org licenses isc
isc | hereby | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted | |
gpl-1 | gnu | gnu general public licen[cs]e (version |v)1( 0)? | gpl 1 0( only| or later)? | gnu org licenses (old licenses )?gpl 1 0
gpl-2 | gnu | gnu general public licen[cs]e (version |v)2( 0)? | gpl 2 0( only| or later)? | gnu org licenses (old licenses )?gpl 2 0
gpl-3 | gnu | gnu general public licen[cs]e (version |v)3( 0)? | gpl 3 0( only| or later)? | gnu org licenses gpl 3 0
lgpl-2 | gnu | gnu library general public licen[cs]e (version |v)2( 0)? | lgpl 2 0( only| or later)? | gnu org licenses old licenses lgpl 2 0
lgpl-2.1 | gnu | gnu lesser general public licen[cs]e (version |v)2 1 | lgpl 2 1( only| or later)? | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3 | gnu | gnu lesser general public licen[cs]e (version |v)3( 0)? | lgpl 3 0( only| or later)? | gnu org licenses lgpl 3 0
agpl-3 | gnu | gnu affero general public licen[cs]e( (version |v)3( 0)?)? | agpl 3 0( only| or later)? | gnu org licenses agpl 3 0
gpl-2 | gpl | (gnu )?gpl (version |v)?2( 0)?( only| or later)? | |
gpl-2 | gplv2 | (gnu )?gplv2( 0)? | |
gpl-3 | gpl | (gnu )?gpl (version |v)?3( 0)?( only| or later)? | |
gpl-3 | gplv3 | (gnu )?gplv3( 0)? | |
lgpl-2.1 | lgpl | (gnu )?lgpl (version |v)?2 1( only| or later)? | |
lgpl-2.1 | lgplv2 | (gnu )?lgplv2 1 | |
lgpl-3 | lgpl | (gnu )?lgpl (version |v)?3( 0)?( only| or later)? | |
lgpl-3 | lgplv3 | (gnu )?lgplv3( 0)? | |
agpl-3 | agpl | (gnu )?agpl (version |v)?3( 0)?( only| or later)? | |
agpl-3 | agplv3 | (gnu )?agplv3( 0)? | |
gfdl-1.1 | gnu | gnu free documentation licen[cs]e (version |v)1 1 | gfdl 1 1( only| or later)? | gnu org licenses old licenses fdl 1 1
gfdl-1.2 | gnu | gnu free documentation licen[cs]e (version |v)1 2 | gfdl 1 2( only| or later)? | gnu org licenses old licenses fdl 1 2
gfdl-1.3 | gnu | gnu free documentation licen[cs]e (version |v)1 3 | gfdl 1 3( only| or later)? | gnu org licenses fdl 1 3
mpl-1.1 | mozilla | mozilla public licen[cs]e (version |v)?1 1 | mpl 1 1 | mozilla org mpl 1 1
mpl-2 | mozilla | mozilla public licen[cs]e (version |v)?2( 0)? | mpl 2 0 | mozilla org (en us )?mpl 2 0
epl-1 | eclipse | eclipse public licen[cs]e (version |v)?1( 0)? | epl 1 0 | eclipse org legal epl v10
epl-2 | eclipse | eclipse public licen[cs]e (version |v)?2( 0)? | epl 2 0 | eclipse org legal epl 2 0
edl-1 | eclipse | eclipse distribution licen[cs]e (version |v)?1( 0)? | | eclipse org org documents edl v10
cddl-1 | common | common development and distribution licen[cs]e( (version |v)?1 0)? | cddl 1 0 | opensource org licenses cddl 1 0
cpl-1 | common | common public licen[cs]e( (version |v)?1 0)? | cpl 1 0 | opensource org licenses cpl 1 0
cpal-1 | common | common public attribution licen[cs]e( (version |v)?1 0)? | cpal 1 0 | opensource org licenses cpal 1 0
eupl-1.2 | european | european union public licen[cs]e( (version |v)?1 [12])? | eupl 1 2 | joinup ec europa eu collection eupl
ecl-2 | educational | educational community licen[cs]e (version |v)?2( 0)? | ecl 2 0 | opensource org licenses ecl 2 0
afl-3 | academic | academic free licen[cs]e (version |v)?3( 0)? | afl 3 0 | opensource org licenses afl 3 0
osl-3 | open | open software licen[cs]e (version |v)?3( 0)? | osl 3 0 | opensource org licenses osl 3 0
ofl-1.1 | font | sil open font licen[cs]e( (version |v)?1 1)? | ofl 1 1 | scripts sil org ofl
odbl-1 | database | open (data commons open )?database licen[cs]e( (version |v)?1 0)? | odbl 1 0 | opendatacommons org licenses odbl
odc-by-1 | commons | open data commons attribution licen[cs]e | odc by 1 0 | opendatacommons org licenses by
pddl-1 | domain | public domain dedication and licen[cs]e | pddl 1 0 | opendatacommons org licenses pddl
artistic-1 | artistic | artistic licen[cs]e (version |v)?1( 0)? | artistic 1 0 | opensource org licenses artistic 1 0
artistic-2 | artistic | artistic licen[cs]e (version |v)?2( 0)? | artistic 2 0 | opensource org licenses artistic 2 0
bsl-1 | boost | boost software licen[cs]e( (version |v)?1 0)? | bsl 1 0 | boost org license 1 0
busl-1.1 | business | business source licen[cs]e( (version |v)?1 1)? | busl 1 1 | mariadb com bsl11
sspl-1 | side | server side public licen[cs]e( (version |v)?1)? | sspl 1 0 | mongodb com licensing server side public license
elastic-2 | elastic | elastic licen[cs]e (version |v)?2( 0)? | elastic 2 0 | elastic co licensing elastic license
polyform-nc-1 | polyform | polyform noncommercial licen[cs]e( 1 0 0)? | polyform noncommercial 1 0 0 | polyformproject org licenses noncommercial
prosperity-3 | prosperity | prosperity public licen[cs]e( 3 0 0)? | | prosperitylicense com
zlib | zlib | zlib( libpng)? licen[cs]e | zlib | opensource org licenses zlib
libpng | libpng | libpng licen[cs]e( version 2)? | libpng( 2 0)? | libpng org pub png src libpng license
openssl | openssl | openssl( ssleay)? licen[cs]e | openssl | openssl org source license
php-3 | php | php licen[cs]e (version |v)?3( 0[01]?)? | php 3 01? | php net license
python-2 | python | python (software foundation )?licen[cs]e( (version |v)?2)? | (psf|python) 2 0 | docs python org 3 license
ruby | ruby | ruby licen[cs]e | ruby | ruby lang org en about license
postgresql | postgresql | postgresql licen[cs]e | postgresql | opensource org licenses postgresql
unlicense | unlicense | the unlicense|unlicense org | unlicense | unlicense org
wtfpl | wtfpl | wtfpl( licen[cs]e)? | wtfpl | wtfpl net
beerware | beerware | beerware licen[cs]e | |
beerware | beer | beer ware licen[cs]e|the beer ware license | beerware | people freebsd org phk license
json | json | json licen[cs]e | json | json org license
vim | vim | vim licen[cs]e | vim | vimdoc sourceforge net htmldoc uganda license
w3c | w3c | w3c software (notice and )?licen[cs]e | w3c | w3 org consortium legal 2015 copyright software and document license
unicode | unicode | unicode licen[cs]e( agreement| v3)? | unicode (dfs 2016|3 0) | unicode org license
x11 | x11 | x11 licen[cs]e | x11 | xfree86 org 3 3 6 copyright2 license
ms-pl | microsoft | microsoft public licen[cs]e | ms pl | opensource org licenses ms pl
ms-rl | microsoft | microsoft reciprocal licen[cs]e | ms rl | opensource org licenses ms rl
upl-1 | universal | universal permissive licen[cs]e( (version |v)?1 0)? | upl 1 0 | oss oracle com licenses upl
mulan-2 | mulan | mulan permissive software licen[cs]e( (version |v)?2)? | mulanpsl 2 0 | license coscl org cn mulanpsl2
cecill-2.1 | cecill | cecill (free software )?licen[cs]e( agreement)?( 2 1)? | cecill 2 1 | cecill info licences licence cecill
openrail-m | openrail | (bigscience |creativeml )?openrail m?( licen[cs]e)? | | huggingface co spaces bigscience license
llama | llama | llama [234]( [0-9])? community licen[cs]e( agreement)? | | llama com llama[0-9]* license
cc0-1 | cc0 | cc0( 1 0)?( universal)? | cc0 1 0 | creativecommons org publicdomain zero 1 0
cc-by | by | cc by [1-4] [05]|(under|licen[cs]ed) cc by|cc by licen[cs]e | cc by [1-4] [05] | creativecommons org licenses by [1-4] [05]
cc-by-sa | attribution | attribution share ?alike [1-4] [05] licen[cs]e | |
cc-by-sa | sa | cc by sa( [1-4] [05])? | cc by sa [1-4] [05] | creativecommons org licenses by sa [1-4] [05]
cc-by-nd | nd | cc by nd( [1-4] [05])? | cc by nd [1-4] [05] | creativecommons org licenses by nd [1-4] [05]
cc-by-nc | nc | cc by nc( [1-4] [05])? | cc by nc [1-4] [05] | creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa | sa | cc by nc sa( [1-4] [05])? | cc by nc sa [1-4] [05] | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | nd | cc by nc nd( [1-4] [05])? | cc by nc nd [1-4] [05] | creativecommons org licenses by nc nd [1-4] [05]
gpl | public | gnu general public licen[cs]e | | gnu org licenses gpl
gpl | gpl | gnu gpl|gpl licen[cs]ed? | |
lgpl | lesser | gnu lesser general public licen[cs]e | | gnu org licenses lgpl
gfdl | documentation | gnu free documentation licen[cs]e | | gnu org licenses fdl
apache | apache | apache (software )?licen[cs]e | | apache org licenses
bsd | bsd | bsd (style )?licen[cs]ed? | | opensource org licenses bsd license
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted | |
mpl | mozilla | mozilla public licen[cs]e | | mozilla org mpl
creative-commons | commons | creative commons licen[cs]e|creative commons attribution( [1-4] [05])?( international)? licen[cs]e | | creativecommons org licenses
public-domain | domain | (in|into|to) the public domain | | creativecommons org publicdomain mark 1 0
"""

#: Any text that a rule or phrase matches also matches this, in whatever case and punctuation.
GATE = r"(?i)licen[cs]|gpl|spdx|creativecommons|opendatacommons|openrail|wtfpl|mozilla|boost|mariadb|sil[^0-9a-z]+org|coscl|eupl|eclipse|cc0|cc[^0-9a-z]+by|public[^0-9a-z]+domain|mit[^0-9a-z]+no[^0-9a-z]+attribution|bsd[^0-9a-z]+[23]|hereby[^0-9a-z]+granted|redistribution[^0-9a-z]+and[^0-9a-z]+use"


@dataclass(frozen=True)
class Rule:
    """A signature; of two overlapping detections the one with the lower ``rank`` is surer."""

    label: str
    keyword: str
    pattern: str
    rank: int
    weight: float


def license_rules() -> list[Rule]:
    """The phrases, then for each license its SPDX tag, its address, its identifier after the word license, and its name.

    Identifiers that are also common words (json, ruby) count only in SPDX tags."""
    rules = [Rule(label, phrase.split()[-1], phrase, 0, 1.0) for phrase, label in PHRASES]
    for line in LICENSES.strip().splitlines():
        label, keyword, name, spdx, address = (x.strip() for x in re.split(r" \|(?= |$)", line))
        rules += [Rule(label, "spdx", f"spdx license identifier (?:{spdx})", 1, 1.0)] if spdx else []
        rules += [Rule(label, address.split()[0], address, 2, 0.95)] if address else []
        rules += [Rule(label, re.match("[a-z0-9]+|", spdx)[0] or "license", f"license (?:{spdx})", 3, 0.85)] if re.search(r"^(mit|isc)$|\d", spdx) else []
        rules.append(Rule(label, keyword, name, 3, 0.85))
    return rules
