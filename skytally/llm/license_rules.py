"""Pattern rules for detecting license notices.

Patterns are matched against normalized text: lowercase words joined by single spaces, with punctuation removed, so
``Apache-2.0`` becomes ``apache 2 0``. Matches start and end at word boundaries. Each table row has a label, a keyword
(a whole word that every match contains) and a pattern. Patterns can use macros: ``<v>`` expands to the version number
prefixes, ``<lic>`` to both spellings of license, and so on.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``priority`` (0 to 100) indicates confidence; the higher one wins when detections overlap."""

    label: str
    keyword: str
    pattern: str
    priority: int


_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<lic>": "licen[sc]e",
    "<later>": "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives?)(?: works)?",
    "<sa>": "share ?alike",
}

# Licenses qualified by an exception or an "or later" clause.
_QUALIFIED_NAME_TABLE = """
agpl-3.0-or-later    affero       affero general public <lic> <fsf><v>3(?: 0)? <later>
agpl-3.0-or-later    agpl         agpl <v>3(?: 0)? <later>
agpl-3.0-or-later    agplv3       agplv3 <later>
apache-2.0-llvm      llvm         apache (?:<lic> )?<v>2 0 with llvm exceptions?
gfdl-1.3-or-later    gnu          gnu free documentation <lic> <v>1 3 <later>
gpl-2.0-classpath    classpath    (?:gpl|general public <lic>) <v>2(?: 0)? (?:only )?with (?:the )?classpath exception
gpl-2.0-linux        syscall      gpl <v>2 0 (?:only )?with linux syscall note
gpl-2.0-or-later     general      (?:gnu )?general public <lic> <fsf><v>2(?: 0)? <later>
gpl-2.0-or-later     gpl          (?:gnu )?gpl <v>2(?: 0)? <later>
gpl-2.0-or-later     gplv2        gplv2 <later>
gpl-3.0-gcc          gcc          gpl <v>3(?: 0)? with (?:the )?gcc (?:runtime library )?exception
gpl-3.0-or-later     general      (?:gnu )?general public <lic> <fsf><v>3(?: 0)? <later>
gpl-3.0-or-later     gpl          (?:gnu )?gpl <v>3(?: 0)? <later>
gpl-3.0-or-later     gplv3        gplv3 <later>
lgpl-2.0-or-later    library      library general public <lic> <fsf><v>2(?: 0)? <later>
lgpl-2.0-or-later    lesser       lesser general public <lic> <fsf><v>2(?: 0)? <later>
lgpl-2.1-or-later    lesser       lesser general public <lic> <fsf><v>2 1 <later>
lgpl-2.1-or-later    lgpl         lgpl <v>2 1 <later>
lgpl-3.0-or-later    lesser       lesser general public <lic> <fsf><v>3(?: 0)? <later>
lgpl-3.0-or-later    lgpl         lgpl <v>3(?: 0)? <later>
mpl-2.0-no-copyleft  copyleft     mpl 2 0 no copyleft exception
"""

# Specific licenses, matched by name or identifier.
_EXACT_NAME_TABLE = """
0bsd                 0bsd         0bsd
0bsd                 bsd          bsd zero clause|zero clause bsd
afl-2.1              academic     academic free <lic> <v>2 1
afl-3.0              academic     academic free <lic> <v>3 0
afl-3.0              afl          afl <v>3 0
agpl-1.0             affero       affero general public <lic> <v>1(?: 0)?
agpl-3.0             affero       affero (?:general public <lic>|gpl) <fsf><v>3(?: 0)?
agpl-3.0             agpl         agpl <v>3(?: 0)?
agpl-3.0             agplv3       agplv3
apache-1.0           apache       apache (?:software )?<lic> <v>1 0
apache-1.1           apache       apache (?:software )?<lic> <v>1 1
apache-2.0           apache       apache (?:software )?<lic> <v>2(?: 0)?
apache-2.0           apache       apache <v>2(?: 0)? <lic>d?|(?:<lic>|identifier|under) apache <v>2(?: 0)?
apsl-2.0             apple        apple public source <lic> <v>2 0
artistic-1.0         artistic     artistic (?:<lic> )?<v>1 0
artistic-2.0         artistic     artistic (?:<lic> )?<v>2 0
blueoak-1.0.0        oak          blue oak model <lic>
bsd-1-clause         bsd          bsd 1 clause
bsd-2-clause         bsd          bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause         simplified   simplified bsd <lic>
bsd-2-clause         freebsd      freebsd <lic>
bsd-2-clause-patent  patent       bsd 2 clause (?:plus )?patent
bsd-3-clause         bsd          bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause         bsd          (?:new|revised|modified) bsd <lic>
bsd-3-clause-clear   bsd          bsd 3 clause clear|clear bsd <lic>
bsd-4-clause         bsd          bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <lic>
bsl-1.0              boost        boost software <lic>(?: <v>1 0)?
bsl-1.0              bsl          bsl 1 0
busl-1.1             business     business source <lic>(?: <v>1 1)?
busl-1.1             busl         busl 1 1
cc-by-2.0            cc           cc by 2 0
cc-by-2.5            cc           cc by 2 5
cc-by-3.0            cc           cc by 3 0
cc-by-4.0            cc           cc by 4 0
cc-by-2.0            commons      creative commons attribution (?:<lic> )?<v>2 0
cc-by-2.5            commons      creative commons attribution (?:<lic> )?<v>2 5
cc-by-3.0            commons      creative commons attribution (?:<lic> )?<v>3 0
cc-by-4.0            commons      creative commons attribution (?:<lic> )?<v>4 0
cc-by-nc             cc           cc by nc
cc-by-nc             attribution  (?:creative commons )?attribution <nc>
cc-by-nc             kommerziell  namensnennung nicht kommerziell
cc-by-nc             commerciale  attribution pas d(?: |’)utilisation commerciale
cc-by-nc             nocomercial  (?:atribución|reconocimiento) nocomercial
cc-by-nc-nd          cc           cc by nc nd
cc-by-nc-nd          attribution  (?:creative commons )?attribution <nc> <nd>
cc-by-nc-nd          kommerziell  namensnennung nicht kommerziell keine bearbeitung(?:en)?
cc-by-nc-nd          nocomercial  (?:atribución|reconocimiento) nocomercial sin(?:obra)?derivadas?
cc-by-nc-sa          cc           cc by nc sa
cc-by-nc-sa          attribution  (?:creative commons )?attribution <nc> <sa>
cc-by-nc-sa          nocomercial  (?:atribución|reconocimiento) nocomercial compartirigual
cc-by-nd             cc           cc by nd
cc-by-nd             attribution  (?:creative commons )?attribution <nd>
cc-by-sa             cc           cc by sa
cc-by-sa             attribution  (?:creative commons )?attribution <sa>
cc-by-sa             weitergabe   namensnennung weitergabe unter gleichen bedingungen
cc-by-sa             partage      attribution partage dans les mêmes conditions
cc0-1.0              cc0          cc0(?: 1 0)?(?: universal)?
cc0-1.0              zero         (?:creative commons|cc) zero
cddl-1.0             cddl         cddl <v>1 0
cddl-1.1             cddl         cddl <v>1 1
cdla-permissive      permissive   (?:cdla|community data <lic> agreement) permissive
cdla-sharing         sharing      (?:cdla|community data <lic> agreement) sharing
cecill-2.1           cecill       cecill <v>2 1
cecill-b             cecill       cecill b
cecill-c             cecill       cecill c
cern-ohl             cern         cern (?:ohl|open hardware <lic>)
cpal-1.0             attribution  common public attribution <lic>
cpl-1.0              common       common public <lic> <v>1 0
dl-de-by-2.0         datenlizenz  datenlizenz deutschland namensnennung
dl-de-zero-2.0       datenlizenz  datenlizenz deutschland zero
ecl-2.0              educational  educational community <lic> <v>2 0
elastic-2.0          elastic      elastic <lic> <v>2(?: 0)?
epl-1.0              eclipse      eclipse public <lic> <v>1 0
epl-1.0              epl          epl <v>1 0
epl-2.0              eclipse      eclipse public <lic> <v>2 0
epl-2.0              epl          epl <v>2 0
etalab-2.0           etalab       etalab <v>2 0|licence ouverte etalab
eupl-1.1             eupl         eupl <v>1 1
eupl-1.2             eupl         eupl <v>1 2
eupl-1.2             union        european union public <lic> <v>1 2
gfdl-1.1             gnu          gnu free documentation <lic> <v>1 1
gfdl-1.2             gnu          gnu free documentation <lic> <v>1 2
gfdl-1.2             gfdl         gfdl <v>1 2
gfdl-1.3             gnu          gnu free documentation <lic> <v>1 3
gfdl-1.3             gfdl         gfdl <v>1 3
gpl-1.0              general      (?:gnu )?general public <lic> <fsf><v>1(?: 0)?
gpl-2.0              general      (?:gnu )?general public <lic> (?:gpl )?<fsf><v>2(?: 0)?
gpl-2.0              gnu          version 2 of the gnu general public <lic>
gpl-2.0              gpl          (?:gnu )?gpl <v>2(?: 0)?
gpl-2.0              gplv2        gplv2
gpl-3.0              general      (?:gnu )?general public <lic> (?:gpl )?<fsf><v>3(?: 0)?
gpl-3.0              gnu          version 3 of the gnu general public <lic>
gpl-3.0              gpl          (?:gnu )?gpl <v>3(?: 0)?
gpl-3.0              gplv3        gplv3
ipl-1.0              ibm          ibm public <lic>(?: <v>1 0)?
isc                  isc          isc <lic>d?|(?:<lic>|identifier) isc
lgpl-2.0             library      library general public <lic> <fsf><v>2(?: 0)?
lgpl-2.0             lesser       lesser general public <lic> <fsf><v>2(?: 0)?
lgpl-2.0             lgpl         lgpl <v>2(?: 0)?
lgpl-2.1             lesser       lesser (?:general public <lic>|gpl) <fsf><v>2 1
lgpl-2.1             lgpl         lgpl <v>2 1
lgpl-2.1             lgplv2       lgplv2 1
lgpl-3.0             lesser       lesser (?:general public <lic>|gpl) <fsf><v>3(?: 0)?
lgpl-3.0             lgpl         lgpl <v>3(?: 0)?
lgpl-3.0             lgplv3       lgplv3
lppl-1.3c            latex        latex project public <lic> <v>1 3c
mit                  mit          mit (?:x11 |expat )?<lic>d?
mit                  mit          (?:<lic>|identifier|(?:released|<lic>d) under) mit
mit                  expat        expat <lic>
mit-0                mit          mit no attribution|(?:<lic>|identifier) mit 0
mpl-1.1              mozilla      mozilla public <lic> <v>1 1
mpl-1.1              mpl          mpl <v>1 1
mpl-2.0              mozilla      mozilla public <lic> <v>2(?: 0)?
mpl-2.0              mpl          mpl <v>2(?: 0)?
ms-pl                microsoft    microsoft public <lic>
ms-rl                microsoft    microsoft reciprocal <lic>
mulanpsl-2.0         mulan        mulan (?:psl|permissive software <lic>) <v>2
ncsa                 ncsa         ncsa (?:open source )?<lic>
odbl-1.0             odbl         odbl(?: <v>1 0)?
odbl-1.0             database     open database <lic>
odc-by-1.0           commons      open data commons attribution <lic>
ofl-1.1              font         open font <lic>(?: <v>1 1)?
ofl-1.1              ofl          ofl <v>1 1|sil ofl
ogl-canada-2.0       canada       open government <lic> canada
ogl-uk-3.0           government   open government <lic> <v>3(?: 0)?
openssl              openssl      openssl <lic>
osl-3.0              software     open software <lic> <v>3 0
osl-3.0              osl          osl <v>3 0
pddl-1.0             dedication   public domain dedication (?:and )?<lic>
php-3.01             php          php <lic> <v>3 01
polyform-nc          polyform     polyform <nc>
postgresql           postgresql   postgresql <lic>
psf-2.0              python       python software foundation <lic>
psf-2.0              psf          psf (?:2 0|<lic>)
qpl-1.0              q            q public <lic>
sspl-1.0             server       server side public <lic>
sspl-1.0             sspl         sspl <v>1(?: 0)?
unlicense            unlicense    (?:the|<lic>|identifier) unlicense
upl-1.0              permissive   universal permissive <lic>
w3c                  w3c          w3c (?:software|document) (?:and document )?(?:notice and )?<lic>
wtfpl                wtfpl        wtfpl
zlib                 zlib         zlib (?:libpng )?<lic>|(?:<lic>|identifier) zlib
zpl-2.1              zope         zope public <lic> (?:zpl )?<v>2 1
"""

# License URLs.
_URL_TABLE = """
agpl                 gnu          gnu org licenses agpl
apache-2.0           apache       apache org licenses license 2 0
cc-by                creativecommons  creativecommons org licenses by
cc-by-nc             creativecommons  creativecommons org licenses by nc
cc-by-nc-nd          creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa          creativecommons  creativecommons org licenses by nc sa
cc-by-nd             creativecommons  creativecommons org licenses by nd
cc-by-sa             creativecommons  creativecommons org licenses by sa
cc0-1.0              creativecommons  creativecommons org publicdomain zero
epl                  eclipse      eclipse org legal epl
gfdl                 gnu          gnu org (?:licenses|copyleft) fdl
gpl                  gnu          gnu org (?:licenses|copyleft) (?:old licenses )?gpl
lgpl                 gnu          gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
mit                  opensource   opensource org licenses? mit
mpl                  mozilla      mozilla org (?:en us )?mpl
public-domain        creativecommons  creativecommons org publicdomain mark
unlicense            unlicense    unlicense org
"""

# Distinctive phrases that identify a license's text even when the license is not named.
_LICENSE_TEXT_TABLE = """
apache-2.0           asf          licensed to the apache software foundation asf under one or more
apache-2.0           compliance   you may not use this file except in compliance with the <lic>
beerware             beer         you can buy me a beer in return
bsd                  binary       redistribution and use in source and binary forms with or without modification
bsd-3-clause         endorse      neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote products
bsd-4-clause         advertising  all advertising materials mentioning features or use of this software
bsl-1.0              hereby       permission is hereby granted free of charge to any person or organization obtaining
fsfap                royalty      are permitted in any medium without royalty provided the copyright notice
gfdl                 invariant    with no invariant sections no front cover texts
hpnd                 hereby       and its documentation for any purpose and without fee is hereby granted
isc                  hereby       this software for any purpose with or without fee is hereby granted
json                 evil         the software shall be used for good not evil
mit                  hereby       permission is hereby granted free of charge to any person obtaining a copy
mit                  substantial  shall be included in all copies or substantial portions of the software
mpl-2.0              mpl          if a copy of the mpl was not distributed with this file
postgresql           agreement    without fee and without a written agreement is hereby granted
unlicense            unencumbered this is free and unencumbered software released into the public domain
zlib                 misrepresented  the origin of this software must not be misrepresented
"""

# Unversioned license families and plain-language terms of use.
_GENERIC_NAME_TABLE = """
afl                  academic     academic free <lic>
agpl                 affero       affero (?:general public <lic>|gpl)
agpl                 agpl         agpl
apache               apache       apache (?:software )?<lic>
artistic             artistic     (?:under the|perl) artistic <lic>
artistic             perl         under the same terms as perl itself
bsd                  bsd          bsd (?:style )?<lic>d?
cc                   commons      creative commons <lic>
cc-by                commons      creative commons (?:attribution|namensnennung|atribución|paternité)
cddl                 development  common development and distribution <lic>
epl                  eclipse      eclipse public <lic>
eupl                 union        european union public <lic>
gfdl                 gnu          gnu (?:free documentation <lic>|fdl)
gpl                  general      general public licence
gpl                  gpl          gnu gpl|gpl <lic>d?|under (?:the )?gpl
gpl                  publique     licence publique générale
lgpl                 general      (?:lesser|library) general public <lic>
lgpl                 lgpl         lgpl
mpl                  mozilla      mozilla public <lic>
no-ai-training       train        not be used to train (?:ai|artificial intelligence|machine learning)
no-ai-training       mining       text and data mining (?:is |rights are )?(?:expressly )?(?:reserved|prohibited)
no-redistribution    permission   (?:may not be|no part of (?:[^ ]+ ){1,4}may be) reproduced (?:[^ ]+ ){0,40}?permission
no-redistribution    prohibited   unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,10}?prohibited
no-redistribution    redistribute do not (?:copy or )?redistribute
non-commercial       only         for (?:personal (?:and )?)?<nc> (?:use|purposes) only
non-commercial       commercial   not for commercial use|commercial use is (?:prohibited|not permitted)
ogl                  government   open government <lic>
openrail             openrail     openrail(?: m)?
proprietary          proprietary  proprietary and confidential|confidential and proprietary
proprietary          agreement    end user <lic> agreement
public-domain        domain       (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain        gemeinfrei   gemeinfrei
public-domain        domaine      dans le domaine public
public-domain        dominio      (?:en el|al|de) dominio público
reserved             vorbehalten  alle rechte vorbehalten
reserved             droits       tous droits r(?:é|É|e)serv(?:é|É|e)s
reserved             derechos     todos los derechos reservados|reservados todos los derechos
reserved             direitos     todos os direitos reservados
reserved             diritti      tutti i diritti (?:sono )?riservati
reserved             rechten      alle rechten voorbehouden
reserved             prawa        wszelkie prawa zastrzeżone
"""

# The three phrases that are reported even inside a more specific notice.
_BASE_TABLE = """
cc-by                cc           cc by
gpl                  general      general public license
reserved             reserved     all rights reserved
"""

# Copyright notices that state no license terms.
_COPYRIGHT_TABLE = """
copyright            copyright    copyright (?:c |© ?)?(?:19|20)[0-9][0-9]
copyright            ©            © (?:19|20)[0-9][0-9]
copyright            copyright    (?:is|are) protected by copyright
some-reserved        reserved     some rights reserved
"""


def parse_rules(table: str, priority: int) -> tuple[LicenseRule, ...]:
    """Expand the macros in a rule table and parse each row into a rule with the given priority."""
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    return tuple(
        LicenseRule(*line.split(maxsplit=2), priority)
        for line in table.strip().splitlines()
    )


BASE_RULES = parse_rules(_BASE_TABLE, 50)

RULES = (
    *parse_rules(_QUALIFIED_NAME_TABLE, 100),
    *parse_rules(_EXACT_NAME_TABLE, 90),
    *parse_rules(_URL_TABLE, 80),
    *parse_rules(_LICENSE_TEXT_TABLE, 75),
    *parse_rules(_GENERIC_NAME_TABLE, 60),
    *BASE_RULES,
    *parse_rules(_COPYRIGHT_TABLE, 30),
)
