"""Signature rules for licence statements, one per line.

A line holds a label, a tier, a keyword and a regular expression, separated by
``|``. Expressions read lower-cased words separated by single spaces and match
whole words; punctuation is gone, so "GPL-2.0" reads ``gpl 2 0``. The keyword
occurs in every text that the expression can match.

Tiers: ``text`` is a clause of the licence itself, ``notice`` a statement that
applies a licence, ``name`` a licence's name, ``hint`` words about rights.
"""

RULES = r"""
mit|text|permission is hereby granted|permission is hereby granted free of charge to any person obtaining a copy
mit|text|substantial portions of the software|shall be included in all copies or substantial portions of the software
mit|text|deal in the software|to deal in the software without restriction
mit|notice|mit license|(?:released|licensed|distributed|available|published|provided) under (?:the )?(?:terms of the )?mit license
mit|notice|license identifier mit|spdx license identifier mit
mit|notice|license mit|license mit
mit|name|mit license|mit license
mit|name|expat|expat license
mit-0|notice|license identifier mit 0|spdx license identifier mit 0
mit-0|name|mit no attribution|mit no attribution
x11|notice|license identifier x11|spdx license identifier x11
x11|name|x11 license|x11 license
isc|text|permission to use copy modify and|permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc|notice|isc license|(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?isc license
isc|notice|license identifier isc|spdx license identifier isc
isc|name|isc license|isc license
0bsd|notice|license identifier 0bsd|spdx license identifier 0bsd
0bsd|name|zero clause bsd|zero clause bsd
bsd|text|redistribution and use in source|redistribution and use in source and binary forms with or without modification are permitted
bsd|text|redistributions of source code|redistributions of source code must retain the above copyright notice
bsd|text|redistributions in binary form|redistributions in binary form must reproduce the above copyright notice
bsd|notice|bsd style license|(?:governed|covered|licensed) (?:by|under) a bsd style license
bsd|notice|bsd license|(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?bsd license
bsd|name|bsd license|bsd license
bsd-2-clause|notice|license identifier bsd 2 clause|spdx license identifier bsd 2 clause
bsd-2-clause|name|simplified bsd|simplified bsd license
bsd-2-clause|name|bsd 2 clause|bsd 2 clause
bsd-2-clause|name|2 clause bsd|2 clause bsd
bsd-2-clause|name|freebsd license|freebsd license
bsd-3-clause|text|neither the name of|neither the name of .{1,120}? nor the names of its contributors may be used to endorse
bsd-3-clause|notice|license identifier bsd 3 clause|spdx license identifier bsd 3 clause
bsd-3-clause|name|bsd 3 clause|bsd 3 clause
bsd-3-clause|name|3 clause bsd|3 clause bsd
bsd-3-clause|name|new bsd license|new bsd license
bsd-3-clause|name|revised bsd|revised bsd license
bsd-4-clause|text|all advertising materials|all advertising materials mentioning features or use of this software must display
bsd-4-clause|notice|license identifier bsd 4 clause|spdx license identifier bsd 4 clause
bsd-4-clause|name|bsd 4 clause|bsd 4 clause
apache-2.0|text|you may not use this file except|you may not use this file except in compliance with the license
apache-2.0|text|apache org licenses license 2 0|apache org licenses license 2 0
apache-2.0|text|limitations under the license|see the license for the specific language governing permissions and limitations under the license
apache-2.0|notice|apache license|(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?apache license(?: version)? 2(?: 0)?
apache-2.0|notice|license identifier apache 2 0|spdx license identifier apache 2 0
apache-2.0|name|apache license|apache license(?: version)? 2(?: 0)?
apache-2.0|name|apache 2 0|apache 2 0(?: license)?
apache-2.0|name|asl 2 0|asl 2 0
apache-1.1|name|apache software license|apache software license(?: version)? 1 1
apache-1.1|notice|license identifier apache 1 1|spdx license identifier apache 1 1
apache|notice|apache license|(?:released|licensed|distributed|available) under (?:the )?apache license
apache|name|apache license|apache license
gpl-1.0|notice|gnu general public license|gnu general public license (?:as published by the free software foundation )?(?:either )?version 1
gpl-1.0|notice|license identifier gpl 1 0|spdx license identifier gpl 1 0(?: only| or later)?
gpl-2.0|notice|gnu general public license|gnu general public license (?:as published by the free software foundation )?(?:either )?version 2
gpl-2.0|notice|license identifier gpl 2 0|spdx license identifier gpl 2 0(?: only| or later)?
gpl-2.0|name|gpl|(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?
gpl-2.0|name|gplv2|gplv2
gpl-3.0|notice|gnu general public license|gnu general public license (?:as published by the free software foundation )?(?:either )?version 3
gpl-3.0|notice|license identifier gpl 3 0|spdx license identifier gpl 3 0(?: only| or later)?
gpl-3.0|name|gpl|(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?
gpl-3.0|name|gplv3|gplv3
gpl|text|redistribute it and or modify|you can redistribute it and or modify it under the terms of the gnu general public license
gpl|text|you should have received a copy of|you should have received a copy of the gnu general public license
gpl|name|gnu gpl|gnu gpl
gpl|name|gnu public license|gnu public license
lgpl|text|redistribute it and or modify|you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl|text|you should have received a copy of|you should have received a copy of the gnu (?:lesser|library) general public license
lgpl-2.0|notice|gnu library general public license|gnu library general public license (?:either )?version 2
lgpl-2.0|notice|license identifier lgpl 2 0|spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1|notice|gnu lesser general public license|gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1
lgpl-2.1|notice|license identifier lgpl 2 1|spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-2.1|name|lgpl|lgpl ?v?(?:ersion )?2 1
lgpl-3.0|notice|gnu lesser general public license|gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 3
lgpl-3.0|notice|license identifier lgpl 3 0|spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-3.0|name|lgpl|lgpl ?v?(?:ersion )?3(?: 0)?
lgpl|name|lesser general public license|(?:gnu )?lesser general public license
lgpl|name|library general public license|(?:gnu )?library general public license
lgpl|name|gnu lgpl|gnu lgpl
agpl-3.0|notice|gnu affero general public license|gnu affero general public license (?:as published by the free software foundation )?(?:either )?version 3
agpl-3.0|notice|license identifier agpl 3 0|spdx license identifier agpl 3 0(?: only| or later)?
agpl-3.0|name|agpl|agpl ?v?(?:ersion )?3(?: 0)?
agpl|text|redistribute it and or modify|you can redistribute it and or modify it under the terms of the gnu affero general public license
agpl|name|affero general public license|(?:gnu )?affero general public license
gfdl-1.1|notice|gnu free documentation license|gnu free documentation license version 1 1
gfdl-1.2|notice|gnu free documentation license|gnu free documentation license version 1 2
gfdl-1.3|notice|gnu free documentation license|gnu free documentation license version 1 3
gfdl|text|copy distribute and or modify this document|permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl|name|gnu free documentation license|gnu free documentation license
gfdl|name|gfdl|gfdl
mpl-1.1|notice|mozilla public license|mozilla public license (?:version )?1 1
mpl-1.1|notice|license identifier mpl 1 1|spdx license identifier mpl 1 1
mpl-2.0|text|this source code form is subject to|this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0|notice|mozilla public license|mozilla public license (?:version |v )?2 0
mpl-2.0|notice|license identifier mpl 2 0|spdx license identifier mpl 2 0
mpl-2.0|name|mpl 2 0|mpl 2 0
mpl|name|mozilla public license|mozilla public license
epl-1.0|notice|eclipse public license|eclipse public license (?:version |v )?1 0
epl-1.0|notice|license identifier epl 1 0|spdx license identifier epl 1 0
epl-2.0|notice|eclipse public license|eclipse public license (?:version |v )?2 0
epl-2.0|notice|license identifier epl 2 0|spdx license identifier epl 2 0
epl|text|accompanying materials are made available|this program and the accompanying materials are made available under the terms of the eclipse public license
epl|name|eclipse public license|eclipse public license
cpl-1.0|name|common public license|common public license(?: version 1 0)?
ipl-1.0|name|ibm public license|ibm public license(?: version 1 0)?
cddl-1.0|notice|license identifier cddl 1 0|spdx license identifier cddl 1 0
cddl-1.0|name|common development and distribution|common development and distribution license(?: version 1 0)?
cddl|name|cddl|cddl
eupl-1.1|notice|european union public licen|european union public licen[cs]e (?:version |v )?1 1
eupl-1.2|notice|european union public licen|european union public licen[cs]e (?:version |v )?1 2
eupl-1.2|notice|license identifier eupl 1 2|spdx license identifier eupl 1 2
eupl|name|european union public licen|european union public licen[cs]e
cecill|name|cecill|(?:licence )?cecill(?: b| c)?
artistic-1.0|name|artistic license|artistic license (?:version )?1 0
artistic-2.0|notice|license identifier artistic 2 0|spdx license identifier artistic 2 0
artistic-2.0|name|artistic license|artistic license (?:version )?2 0
artistic|name|artistic license|artistic license
perl|notice|same terms as perl itself|under the same terms as perl itself
python-2.0|name|psf license|psf license(?: agreement)?
python-2.0|name|python software foundation license|python software foundation license
ruby|name|ruby license|ruby license
php-3.01|text|version 3 01 of the php license|subject to version 3 01 of the php license
php|name|php license|php license
zlib|text|provided as is without any express|this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib|text|altered source versions|altered source versions must be plainly marked as such
zlib|notice|license identifier zlib|spdx license identifier zlib
zlib|name|zlib license|zlib license
libpng|name|libpng license|libpng license
bsl-1.0|notice|license identifier bsl 1 0|spdx license identifier bsl 1 0
bsl-1.0|name|boost software license|boost software license(?: version 1 0)?
busl-1.1|notice|license identifier busl 1 1|spdx license identifier busl 1 1
busl-1.1|name|business source license|business source license(?: 1 1)?
sspl-1.0|name|server side public license|server side public license
elastic-2.0|name|elastic license|elastic license(?: 2 0)?
polyform|name|polyform|polyform (?:noncommercial|small business|strict|shield|perimeter) license
commons-clause|name|commons clause|commons clause(?: license condition)?
unlicense|text|free and unencumbered software|this is free and unencumbered software released into the public domain
unlicense|notice|license identifier unlicense|spdx license identifier unlicense
unlicense|name|the unlicense|the unlicense
wtfpl|name|wtfpl|wtfpl
wtfpl|text|what the fuck you want to|do what the fuck you want to public license
beerware|text|beer ware license|the beer ware license
ncsa|name|illinois ncsa open source|university of illinois ncsa open source license
postgresql|name|postgresql license|postgresql license
openssl|name|openssl license|openssl license
curl|notice|license identifier curl|spdx license identifier curl
ofl-1.1|text|sil open font license|this font software is licensed under the sil open font license
ofl-1.1|notice|license identifier ofl 1 1|spdx license identifier ofl 1 1
ofl-1.1|name|sil open font license|sil open font license(?: version 1 1)?
ofl-1.1|name|open font license|open font license
ubuntu-font|name|ubuntu font licence|ubuntu font licence
upl-1.0|name|universal permissive license|universal permissive license
ms-pl|name|microsoft public license|microsoft public license
ms-rl|name|microsoft reciprocal license|microsoft reciprocal license
afl-3.0|name|academic free license|academic free license(?: version 3 0)?
osl-3.0|name|open software license|open software license(?: version 3 0)?
ecl-2.0|name|educational community license|educational community license(?: version 2 0)?
lppl|name|latex project public license|latex project public license
vim|name|vim license|vim license
json|text|shall be used for good not evil|the software shall be used for good not evil
mulan-psl-2.0|name|mulan psl|mulan psl ?v2
odbl-1.0|name|open database license|open database license
odbl-1.0|name|odbl|odbl
odc-by-1.0|name|open data commons attribution|open data commons attribution license
pddl-1.0|name|public domain dedication and license|public domain dedication and license
cdla-permissive|name|community data license agreement|community data license agreement permissive
cdla-sharing|name|community data license agreement|community data license agreement sharing
ogl-3.0|name|open government licen|open government licen[cs]e (?:v3 0|version 3)
ogl|name|open government licen|open government licen[cs]e
cc0-1.0|notice|license identifier cc0 1 0|spdx license identifier cc0 1 0
cc0-1.0|notice|creativecommons org publicdomain zero|creativecommons org publicdomain zero 1 0
cc0-1.0|name|cc0|cc0(?: 1 0)?
cc0-1.0|name|creative commons zero|creative commons zero
cc-by-1.0|notice|cc by 1 0|cc by 1 0
cc-by-2.0|notice|cc by 2 0|cc by 2 0
cc-by-2.5|notice|cc by 2 5|cc by 2 5
cc-by-3.0|notice|cc by 3 0|cc by 3 0
cc-by-4.0|notice|cc by 4 0|cc by 4 0
cc-by-4.0|notice|creativecommons org licenses by 4 0|creativecommons org licenses by 4 0
cc-by-3.0|notice|creativecommons org licenses by 3 0|creativecommons org licenses by 3 0
cc-by-4.0|name|creative commons attribution 4 0|creative commons attribution 4 0(?: international)?(?: license)?
cc-by-3.0|name|creative commons attribution 3 0|creative commons attribution 3 0(?: unported)?(?: license)?
cc-by-sa-2.0|notice|cc by sa 2 0|cc by sa 2 0
cc-by-sa-3.0|notice|cc by sa 3 0|cc by sa 3 0
cc-by-sa-4.0|notice|cc by sa 4 0|cc by sa 4 0
cc-by-sa-4.0|notice|creativecommons org licenses by sa 4 0|creativecommons org licenses by sa 4 0
cc-by-sa-3.0|notice|creativecommons org licenses by sa 3 0|creativecommons org licenses by sa 3 0
cc-by-sa|name|cc by sa|cc by sa
cc-by-sa|name|creative commons attribution sharealike|creative commons attribution sharealike(?: [1-4] [05])?(?: license)?
cc-by-sa|name|creative commons attribution share alike|creative commons attribution share alike(?: [1-4] [05])?(?: license)?
cc-by-nd-4.0|notice|cc by nd 4 0|cc by nd 4 0
cc-by-nd|name|cc by nd|cc by nd
cc-by-nd|name|creative commons attribution noderiv|creative commons attribution noderiv(?:s|atives)(?: [1-4] [05])?(?: license)?
cc-by-nc-4.0|notice|cc by nc 4 0|cc by nc 4 0
cc-by-nc-4.0|notice|creativecommons org licenses by nc 4 0|creativecommons org licenses by nc 4 0
cc-by-nc|name|cc by nc|cc by nc
cc-by-nc|name|creative commons attribution noncommercial|creative commons attribution noncommercial(?: [1-4] [05])?(?: license)?
cc-by-nc-sa-4.0|notice|cc by nc sa 4 0|cc by nc sa 4 0
cc-by-nc-sa|notice|creativecommons org licenses by nc sa|creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-sa|name|cc by nc sa|cc by nc sa
cc-by-nc-nd-4.0|notice|cc by nc nd 4 0|cc by nc nd 4 0
cc-by-nc-nd|notice|creativecommons org licenses by nc nd|creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-nd|name|cc by nc nd|cc by nc nd
creative-commons|notice|creative commons license|(?:released|licensed|distributed|available) under a creative commons license
creative-commons|hint|creative commons|creative commons
public-domain|notice|public domain|(?:released|placed|dedicated) (?:into|in|to) the public domain
public-domain|notice|public domain|this (?:work|file|software|text|image) is in the public domain
public-domain|hint|public domain|public domain
openrail|name|openrail|(?:creativeml )?openrail(?: m)?
llama|name|llama 2 community license|llama 2 community license(?: agreement)?
llama|name|llama 3 community license|llama 3 community license(?: agreement)?
proprietary|text|contains confidential|contains confidential (?:information|and trade secret).{1,60}
proprietary|text|contains proprietary|contains proprietary (?:information|and trade secret).{1,60}
proprietary|notice|proprietary and confidential|proprietary and confidential
proprietary|notice|unauthorized copying|unauthorized copying of this (?:file|software|document|work)(?: via any medium)? is strictly prohibited
proprietary|notice|without prior written permission|may not be (?:reproduced|copied|distributed)(?: [^ ]+){0,12} without prior written permission
proprietary|notice|end user license agreement|end user license agreement
non-commercial|notice|non commercial use only|for non commercial use only
non-commercial|notice|noncommercial use only|for noncommercial use only
non-commercial|notice|research purposes only|for (?:academic |non commercial )?research purposes only
copyright|notice|copyright|copyright (?:c )?(?:19|20)[0-9][0-9]
copyright|hint|copyrighted material|copyrighted material
some-rights|notice|some rights reserved|some rights reserved
no-rights|notice|no rights reserved|no rights reserved
open-source|hint|open source license|open source license
free-software|hint|free software license|free software license
"""
