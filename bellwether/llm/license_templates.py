"""Templates for common licences and notices, as (label, template) pairs.

The markup follows the SPDX matching guidelines, except that replaceable regions are bounded by word count:
`<<beginOptional>>…<<endOptional>>` marks optional text, and `<<var;name=holder;words=1-8>>` matches any one to
eight words. `words=1-` has no upper bound and matches up to the literal text that follows it. Case and
punctuation are ignored.

The holder in an optional leading copyright line is bounded. It never affects the label, and without a bound the
match would extend back to any earlier "copyright" in the document.
"""

# Name-only mentions of licence families.
NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_MIT = """
<<beginOptional>>Copyright <<var;name=holder;words=1-16>><<endOptional>>
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=work;words=2-12>>, to deal
in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
portions of the Software.
<<beginOptional>>THE SOFTWARE IS PROVIDED <<var;name=as_is;words=2-2>>, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL <<var;name=holder;words=1->> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<endOptional>>
"""

_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<var;name=bullet;words=0-1>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<var;name=bullet;words=0-1>> Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED
"""

_NO_ENDORSEMENT = """
<<var;name=bullet;words=0-1>> Neither the name of <<var;name=holder;words=1->> nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE = """
<<beginOptional>>Licensed under the<<endOptional>> Apache License, <<beginOptional>>Version<<endOptional>> 2.0
<<beginOptional>>(the <<var;name=term;words=1-1>>); you may not use this file except in compliance with the License.
<<beginOptional>>You may obtain a copy of the License at<<endOptional>><<endOptional>>
"""

_GNU = """
GNU {variant} General Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>>,
<<beginOptional>>either<<endOptional>> version {version}
<<beginOptional>>of the License<<endOptional>><<beginOptional>>, or (at your option) any later version<<endOptional>>
"""

_MOZILLA = """
<<beginOptional>>This Source Code Form is subject to the terms of the<<endOptional>> Mozilla Public License,
<<var;name=version;words=0-1>> 2.0
"""

_ALL_RIGHTS_RESERVED = "<<beginOptional>>Copyright <<var;name=holder;words=1-8>><<endOptional>> All rights reserved"

_CREATIVE_COMMONS_TERMS = {
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

NOTICES = (
    ("mit", _MIT),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD.format(third_clause="")),
    ("bsd-3-clause", _BSD.format(third_clause=_NO_ENDORSEMENT)),
    ("apache-2.0", _APACHE),
    ("gpl-2.0", _GNU.format(variant="", version="2")),
    ("gpl-3.0", _GNU.format(variant="", version="3")),
    ("lgpl-2.1", _GNU.format(variant="Lesser", version="2.1")),
    ("lgpl-3.0", _GNU.format(variant="Lesser", version="3")),
    ("agpl-3.0", _GNU.format(variant="Affero", version="3")),
    ("mpl-2.0", _MOZILLA),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc-by", "Creative Commons Attribution"),
    *((f"cc-by-{code}", f"CC BY-{code}") for code in _CREATIVE_COMMONS_TERMS),
    *(
        (f"cc-by-{code}", f"Creative Commons Attribution-{terms}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    ("all-rights-reserved", _ALL_RIGHTS_RESERVED),
)
