"""Signatures of licences: names, SPDX identifiers and sentences of their texts.

A phrase is written in lower-case words.  A word in brackets may be missing,
``a|b`` stands for either, and a word may hold other pattern syntax.  Of two
rules that match the same words the first one counts.
"""

# Names clear enough to count wherever they stand.
NAMES = {
    "agpl-3.0": ["(gnu) affero general public license (version|v) v?3 (0)", "(gnu) agpl (version|v) v?3 (0)", "(gnu) agplv3 (0)", "(gnu) agpl3"],
    "agpl": ["(gnu) affero general public license", "(gnu) agpl"],
    "lgpl-3.0": ["(gnu) lesser general public license (version|v) v?3 (0)", "(gnu) lgpl (version|v) v?3 (0)", "(gnu) lgplv3 (0)", "(gnu) lgpl3"],
    "lgpl-2.1": ["(gnu) lesser general public license (version|v) v?2 1", "(gnu) lgpl (version|v) v?2 1", "(gnu) lgplv2 1"],
    "lgpl-2.0": ["(gnu) library general public license (version|v) v?2 (0)", "(gnu) library general public license", "(gnu) lgpl (version|v) v?2 (0)",
                 "(gnu) lgplv2 (0)", "(gnu) library or lesser general public license (version|v) v?2 (0)"],
    "lgpl": ["(gnu) lesser general public license", "(gnu) lgpl", "(gnu) library or lesser general public license"],
    "gpl-3.0": ["(gnu) general public license (version|v) v?3 (0)", "(gnu) gpl (version|v) v?3 (0)", "(gnu) gplv3 (0)", "(gnu) gpl3"],
    "gpl-2.0": ["(gnu) general public license (version|v) v?2 (0)", "(gnu) gpl (version|v) v?2 (0)", "(gnu) gplv2 (0)", "(gnu) gpl2"],
    "gpl-1.0": ["(gnu) general public license (version|v) v?1 (0)", "(gnu) gpl (version|v) v?1 (0)", "(gnu) gplv1 (0)"],
    "gpl": ["(gnu) general public license", "(gnu) gpl"],
    "gfdl": ["(gnu) free documentation license", "gnu fdl", "(gnu) gfdl"],
    "apache-2.0": ["apache (software) license (version|v) v?2 (0)", "asl (version|v) v?2 0"],
    "apache-1.1": ["apache (software) license (version|v) v?1 1"],
    "apache-1.0": ["apache (software) license (version|v) v?1 0"],
    "apache": ["apache (software) license"],
    "mit-0": ["mit no attribution (license)"],
    "mit": ["mit license", "expat license", "x11 license", "mit x11 (license)", "mit style license"],
    "0bsd": ["zero clause bsd (license)", "bsd zero clause (license)", "0bsd (license)"],
    "bsd-1-clause": ["1|one clause bsd (license)", "bsd 1|one clause (license)"],
    "bsd-2-clause": ["simplified|freebsd bsd (license)", "2|two clause bsd (license)", "bsd 2|two clause (license)", "freebsd license"],
    "bsd-3-clause": ["new|modified|revised bsd (license)", "3|three clause bsd (license)", "bsd 3|three clause (license)"],
    "bsd-4-clause": ["original bsd (license)", "4|four clause bsd (license)", "bsd 4|four clause (license)"],
    "bsd": ["bsd (style) license"],
    "mpl-2.0": ["mozilla public license (version|v) v?2 (0)"],
    "mpl-1.1": ["mozilla public license (version|v) v?1 1"],
    "mpl-1.0": ["mozilla public license (version|v) v?1 0"],
    "mpl": ["mozilla public license"],
    "epl-2.0": ["eclipse public license (version|v) v?2 (0)"],
    "epl-1.0": ["eclipse public license (version|v) v?1 (0)", "eclipse public license"],
    "edl-1.0": ["eclipse distribution license (version|v) (v?1) (0)"],
    "cpl-1.0": ["common public license (version|v) (v?1) (0)"],
    "ipl-1.0": ["ibm public license (version|v) (v?1) (0)"],
    "cddl-1.1": ["common development and distribution license (version|v) v?1 1"],
    "cddl-1.0": ["common development and distribution license (cddl) (version|v) (v?1) (0)"],
    "cpal-1.0": ["common public attribution license (version|v) (v?1) (0)"],
    "eupl-1.1": ["european union public license (version|v) v?1 1"],
    "eupl-1.2": ["european union public license (version|v) v?1 2", "european union public license"],
    "cecill": ["cecill (free) (software) license"],
    "isc": ["isc license", "internet systems consortium license"],
    "zlib": ["zlib (libpng) license"],
    "libpng": ["libpng license", "png reference library license"],
    "bsl-1.0": ["boost software license (version|v) (v?1) (0)"],
    "busl-1.1": ["business source license (version|v) (v?1) (1)"],
    "sspl-1.0": ["server side public license (version|v) (v?1) (0)"],
    "elastic-2.0": ["elastic license (version|v) (v?2) (0)"],
    "artistic-2.0": ["artistic license (version|v) v?2 (0)"],
    "artistic-1.0": ["artistic license (version|v) (v?1) (0)"],
    "psf-2.0": ["python (software) (foundation) license", "psf license"],
    "php-3.01": ["php license (version|v) (v?3) (01|0)"],
    "ruby": ["ruby license"],
    "postgresql": ["postgresql license"],
    "openssl": ["openssl license"],
    "ofl-1.1": ["(sil) open font license (version|v) (v?1) (1)"],
    "ncsa": ["(university) (of) (illinois) ncsa open source license"],
    "ms-pl": ["microsoft public license"],
    "ms-rl": ["microsoft reciprocal license"],
    "osl-3.0": ["open software license (version|v) (v?3) (0)"],
    "afl-3.0": ["academic free license (version|v) (v?3) (0)"],
    "ecl-2.0": ["educational community license (version|v) (v?2) (0)"],
    "upl-1.0": ["universal permissive license (version|v) (v?1) (0)"],
    "apsl-2.0": ["apple public source license (version|v) (v?2) (0)"],
    "qpl-1.0": ["q public license (version|v) (v?1) (0)"],
    "w3c": ["w3c software (notice) (and) (document) license"],
    "lppl": ["latex project public license"],
    "zpl-2.1": ["zope public license (version|v) (v?2) (1|0)"],
    "mulanpsl-2.0": ["mulan permissive software license (version|v) (v?2) (0)", "mulan psl (v2)"],
    "blueoak-1.0.0": ["blue oak model license"],
    "wtfpl": ["do what the fuck you want to public license", "wtfpl"],
    "beerware": ["beer ware license", "beerware license"],
    "odbl-1.0": ["open (data) database license", "open data commons open database license"],
    "odc-by-1.0": ["open data commons attribution license"],
    "pddl-1.0": ["open data commons public domain dedication"],
    "ogl-uk": ["open government license"],
    "cdla-permissive-2.0": ["community data license agreement permissive (version|v) (v?2) (0)"],
    "cdla-sharing-1.0": ["community data license agreement sharing (version|v) (v?1) (0)"],
    "openrail": ["(creativeml) open rail m (license)", "(creativeml) openrail (m) (license)", "bigscience rail license"],
    "unlicense": ["unlicense"],
    "cc0-1.0": ["(creative) (commons) cc0 (1) (0)", "creative commons zero (license)"],
    "cc-by-nc-nd": [r"cc by nc nd (\d) (\d)", r"creative commons attribution (non) noncommercial|commercial (no) noderivatives|noderivs|derivatives|derivs (\d) (\d)"],
    "cc-by-nc-sa": [r"cc by nc sa (\d) (\d)", r"creative commons attribution (non) noncommercial|commercial (share) sharealike|alike (\d) (\d)"],
    "cc-by-nc": [r"cc by nc (\d) (\d)", r"creative commons attribution (non) noncommercial|commercial (\d) (\d)"],
    "cc-by-nd": [r"cc by nd (\d) (\d)", r"creative commons attribution (no) noderivatives|noderivs|derivatives|derivs (\d) (\d)"],
    "cc-by-sa": [r"cc by sa (\d) (\d)", r"creative commons attribution (share) sharealike|alike (\d) (\d)"],
    "cc-by": [r"cc by \d \d", r"creative commons attribution (\d) (\d)"],
}

# Names with other meanings: they count only in a notice.
SHORT_NAMES = {
    "mit": ["mit", "expat", "x11"],
    "apache-2.0": ["apache (version|v) v?2 (0)"],
    "bsd": ["bsd"],
    "isc": ["isc"],
    "zlib": ["zlib"],
    "ms-pl": ["ms pl"],
    "ms-rl": ["ms rl"],
    "cc-by": ["cc by"],
}

# SPDX identifiers.  Those without a digit are common words or initials and
# count only where an SPDX identifier is announced.
SPDX_IDS = """
0BSD AAL Adobe-2006 Adobe-Glyph ADSL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-1.0-only AGPL-1.0-or-later
AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Aladdin AML AMPAS ANTLR-PD Apache-1.0 Apache-1.1 Apache-2.0 APAFML APL-1.0 APSL-1.0
APSL-1.1 APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-cl8 Artistic-1.0-Perl Artistic-2.0 Bahyph Barr Beerware BitTorrent-1.0
BitTorrent-1.1 blessing BlueOak-1.0.0 Borceux BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause
BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-3-Clause-Modification BSD-4-Clause BSD-4-Clause-UC
BSD-Protection BSD-Source-Code BSL-1.0 BUSL-1.1 bzip2-1.0.6 CAL-1.0 Caldera CATOSL-1.1 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0
CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5
CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0
CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-PDDC
CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1
CECILL-B CECILL-C CERN-OHL-1.1 CERN-OHL-1.2 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 ClArtistic CNRI-Jython CNRI-Python
Condor-1.1 CPAL-1.0 CPL-1.0 CPOL-1.02 CUA-OPL-1.0 curl D-FSL-1.0 DOC ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 eGenix Elastic-2.0 Entessa
EPL-1.0 EPL-2.0 ErlPL-1.1 EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2 Fair Frameworx-1.0 FSFAP FSFUL FSFULLR FTL GFDL-1.1 GFDL-1.1-only
GFDL-1.1-or-later GFDL-1.2 GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3 GFDL-1.3-only GFDL-1.3-or-later GPL-1.0 GPL-1.0-only
GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later gSOAP-1.3b HPND ICU IJG ImageMagick
Info-ZIP Intel IPA IPL-1.0 ISC JasPer-2.0 JSON LAL-1.2 LAL-1.3 LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later Libpng libpng-2.0 libtiff LiLiQ-P-1.1 LiLiQ-R-1.1 LiLiQ-Rplus-1.1
Linux-OpenIB LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c MirOS MIT MIT-0 MIT-CMU MIT-Modern-Variant
Motosoto MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 Naumen
NBPL-1.0 NCSA Net-SNMP NetCDF NGPL NIST-PD Nokia NOSL NPL-1.0 NPL-1.1 NPOSL-3.0 NTP OCLC-2.0 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1
OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0 OGTSL OLDAP-2.8 OpenSSL OPL-1.0 OSET-PL-2.1 OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 Parity-7.0.0
PDDL-1.0 PHP-3.0 PHP-3.01 PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 PostgreSQL PSF-2.0 Python-2.0 Qhull QPL-1.0
RPL-1.1 RPL-1.5 RPSL-1.0 RSCPL Ruby SAX-PD SGI-B-2.0 SimPL-2.0 SISSL Sleepycat SMLNJ SPL-1.0 SSPL-1.0 SugarCRM-1.1.3 TCL Unicode-3.0
Unicode-DFS-2015 Unicode-DFS-2016 Unlicense UPL-1.0 Vim VSL-1.0 W3C W3C-20150513 Watcom-1.0 WTFPL X11 Xnet YPL-1.1 Zend-2.0 Zimbra-1.3
Zlib zlib-acknowledgement ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()

# Sentences by which a licence's own text or standard header is known.
SENTENCES = {
    "mit": ["permission is hereby granted free of charge",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
            "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "bsl-1.0": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
                "unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor"],
    "ofl-1.1": ["permission is hereby granted free of charge to any person obtaining a copy of the font software",
                "neither the font software nor any of its individual components in original or modified versions may be sold by itself"],
    "ncsa": ["to deal with the software without restriction including without limitation the rights to use"],
    "isc": ["permission to use copy modify (and) (or) distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"],
    "0bsd": ["permission to use copy modify (and) (or) distribute this software for any purpose with or without fee is hereby granted"],
    "hpnd": ["permission to use copy modify and distribute this software and its documentation for any purpose"],
    "postgresql": ["permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"],
    "bsd": ["redistribution and use in source and binary forms", "redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice"],
    "bsd-3-clause": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
                     "nor the names of its contributors may be used to endorse or promote products derived from this software",
                     "use of this source code is governed by a bsd style license"],
    "bsd-4-clause": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "bsd-3-clause-clear": ["no express or implied licenses to any party s patent rights are granted by this license"],
    "apache-1.1": ["the end user documentation included with the redistribution if any must include the following acknowledgment"],
    "apache-2.0": ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
                   "you may obtain a copy of the license at (http|https) (www) apache org licenses license 2 0",
                   "licensed to the apache software foundation asf under one or more contributor license agreements",
                   "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce",
                   "you must cause any modified files to carry prominent notices stating that you changed the files"],
    "gpl-3.0": ["gnu general public license as published by the free software foundation (either) version 3",
                "the gnu general public license is a free copyleft license for software and other kinds of works"],
    "gpl-2.0": ["gnu general public license as published by the free software foundation (either) version 2",
                "this general public license applies to most of the free software foundation s software",
                "you may copy and distribute verbatim copies of the program s source code as you receive it"],
    "gpl": ["you should have received a copy of the gnu general public license along with this program"],
    "lgpl-3.0": ["gnu lesser general public license as published by the free software foundation (either) version 3",
                 "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"],
    "lgpl-2.1": ["gnu lesser general public license as published by the free software foundation (either) version 2 1",
                 "this is the first released version of the lesser gpl"],
    "lgpl-2.0": ["gnu library general public license as published by the free software foundation (either) version 2",
                 "this is the first released version of the library gpl"],
    "lgpl": ["you should have received a copy of the gnu lesser general public license along with this library"],
    "agpl-3.0": ["gnu affero general public license as published by the free software foundation (either) version 3",
                 "your modified version must prominently offer all users interacting with it remotely through a computer network"],
    "gfdl": ["permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0",
                "if a copy of the mpl was not distributed with this file you can obtain one at"],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "epl-2.0": ["this program and the accompanying materials are made available under the terms of the eclipse public license (version|v) v?2 0"],
    "epl-1.0": ["the accompanying program is provided under the terms of this eclipse public license",
                "this program and the accompanying materials are made available under the terms of the eclipse public license (version|v) v?1 0"],
    "cpl-1.0": ["the accompanying program is provided under the terms of this common public license"],
    "cddl-1.0": ["the contents of this file are subject to the terms of the common development and distribution license"],
    "eupl-1.2": ["licensed under the eupl (version|v) (v?1) (2)"],
    "zlib": ["this software is provided as is without any express or implied warranty in no event will the authors be held liable",
             "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
             "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
    "openssl": ["this product includes software developed by the openssl project for use in the openssl toolkit"],
    "php-3.01": ["this product includes php software freely available from"],
    "psf-2.0": ["psf hereby grants licensee a nonexclusive royalty free world wide license"],
    "artistic-2.0": ["this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"],
    "artistic-1.0": ["the intent of this document is to state the conditions under which a package may be copied"],
    "unlicense": ["this is free and unencumbered software released into the public domain",
                  "anyone is free to copy modify publish use compile sell or distribute this software"],
    "wtfpl": ["you just do what the fuck you want to"],
    "beerware": ["if we meet some day and you think this stuff is worth it you can buy me a beer in return"],
    "json": ["the software shall be used for good not evil"],
    "fsfap": ["copying and distribution of this file with or without modification are permitted in any medium without royalty"],
    "blessing": ["may you do good and not evil may you find forgiveness for yourself and forgive others"],
    "cc0-1.0": ["has waived all copyright and related or neighboring rights to",
                "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"],
    "cc-by": [r"creativecommons org licenses by \d \d"],
    "cc-by-sa": [r"creativecommons org licenses by sa \d \d"],
    "cc-by-nd": [r"creativecommons org licenses by nd \d \d"],
    "cc-by-nc": [r"creativecommons org licenses by nc \d \d"],
    "cc-by-nc-sa": [r"creativecommons org licenses by nc sa \d \d"],
    "cc-by-nc-nd": [r"creativecommons org licenses by nc nd \d \d"],
    "odbl-1.0": ["made available under the open database license"],
    "busl-1.1": ["the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"],
    "sspl-1.0": ["if you make the functionality of the program or a modified version available to third parties as a service"],
    "elastic-2.0": ["you may not provide the software to third parties as a hosted or managed service"],
}
