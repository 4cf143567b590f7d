"""Mentions and grants of common licenses, as (label, template) pairs in `license_automata` markup."""

# Phrases that mention a license family.
MENTIONS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_LICENSED_UNDER = """<<var;name="verb";match="licensed|released|distributed|published|available">> under
    <<beginOptional>> the terms of <<endOptional>> <<var;name="article";match="the|a|an|">>"""

_HOLDER = '<<var;name="holder";match=".{1,12}">>'

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": 'GNU <<var;name="kind";match="Lesser|Library">> General Public License',
    "agpl": "GNU Affero General Public License",
}
_GNU_VERSIONS = (
    ("gpl", "2.0"),
    ("gpl", "3.0"),
    ("lgpl", "2.1"),
    ("lgpl", "3.0"),
    ("agpl", "3.0"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, <<beginOptional>> either <<endOptional>> version {version}
    <<beginOptional>> of the License <<endOptional>>
    <<beginOptional>> or (at your option) any later version. <<endOptional>>"""

# Creative Commons license conditions, abbreviated and spelled out.
_CC_CONDITIONS = {
    "nc": "NC|NonCommercial|Non-Commercial",
    "sa": "SA|ShareAlike|Share-Alike",
    "nd": "ND|NoDerivatives|NoDerivs|No Derivatives",
}
_CC_VARIANTS = (("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
_CC_BY = '<<var;name="license";match="CC BY|Creative Commons Attribution">>'

_APACHE = f"""{_LICENSED_UNDER} Apache License, <<beginOptional>> Version <<endOptional>> 2.0
    <<beginOptional>> (the "License"); you may not use this file except in compliance with the License.
    <<beginOptional>> You may obtain a copy of the License at
    <<var;name="scheme";match="http|https">>://www.apache.org/licenses/LICENSE-2.0 <<endOptional>> <<endOptional>>"""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    <<beginOptional>> (including the next paragraph) <<endOptional>>
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of
    <<beginOptional>> its <<endOptional>> contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY
    <<var;name="express";match="EXPRESS|EXPRESSED">> OR IMPLIED WARRANTIES"""

_ISC = """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    <<beginOptional>> If a copy of the MPL was not distributed with this file, You can obtain one at
    <<var;name="scheme";match="http|https">>://mozilla.org/MPL/2.0/. <<endOptional>>"""


def _gnu_templates(family: str, version: str) -> list[tuple[str, str]]:
    name = _GNU_NAMES[family]
    version_pattern = version.replace(".0", "<<beginOptional>>.0<<endOptional>>")
    templates = (
        f"{_LICENSED_UNDER} {name}, version {version_pattern}",
        _GNU_NOTICE.format(name=name, version=version_pattern),
    )
    return [(f"{family}-{version}", template) for template in templates]


def _cc_template(conditions: tuple[str, ...]) -> tuple[str, str]:
    condition_patterns = (
        f'<<var;name="{name}";match="{_CC_CONDITIONS[name]}">>' for name in conditions
    )
    return "-".join(["cc-by", *conditions]), " ".join([_CC_BY, *condition_patterns])


# Notices and license texts that grant a specific license or reserve all rights.
GRANTS = (
    ("apache-2.0", _APACHE),
    ("mit-notice", f"{_LICENSED_UNDER} MIT License"),
    ("mit-text", _MIT),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("isc", _ISC),
    ("mpl-2.0", _MPL),
    *(template for version in _GNU_VERSIONS for template in _gnu_templates(*version)),
    ("cc-by-4.0", f"{_CC_BY} 4.0"),
    *map(_cc_template, _CC_VARIANTS),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>> Universal <<endOptional>>"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)

TEMPLATES = (*MENTIONS, *GRANTS)
