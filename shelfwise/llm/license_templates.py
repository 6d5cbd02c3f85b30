"""Text templates for license detection. Matching ignores case and punctuation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license. A match must cover at least ``min_coverage`` of it.

    A coverage of 1 requires a contiguous match. Matches of a ``certain`` template are always
    reported; other matches are suppressed when they overlap a better match.
    """

    label: str
    text: str
    min_coverage: float = 0.7
    certain: bool = False


# Phrases that identify a license regardless of context.
PHRASES = (
    LicenseTemplate("mit", "under the mit license", 1.0, certain=True),
    LicenseTemplate("apache-2", "apache license version 2", 1.0, certain=True),
    LicenseTemplate("cc-by-nc", "cc by nc", 1.0, certain=True),
)

# Official names of common licenses, plus the standard "All rights reserved" notice.
NAMES = tuple(
    LicenseTemplate(label, text, 1.0)
    for label, text in (
        ("agpl-3", "GNU Affero General Public License, version 3"),
        ("all-rights-reserved", "All rights reserved"),
        ("bsd-2-clause", "BSD 2-Clause License"),
        ("bsd-3-clause", "BSD 3-Clause License"),
        ("cc-by", "CC BY 4.0"),
        ("cc-by", "Creative Commons Attribution 4.0"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc0", "CC0 1.0 Universal"),
        ("gpl-2", "GNU General Public License, version 2"),
        ("gpl-3", "GNU General Public License, version 3"),
        ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
        ("lgpl-3", "GNU Lesser General Public License, version 3"),
        ("mpl-2", "Mozilla Public License, version 2.0"),
    )
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# License grants and standard file headers, as published by the license stewards.
NOTICES = (
    LicenseTemplate("agpl-3", _GNU_NOTICE.format("Affero General", "3")),
    LicenseTemplate(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate("bsd-2-clause", _BSD_TERMS),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    LicenseTemplate("gpl-2", _GNU_NOTICE.format("General", "2")),
    LicenseTemplate("gpl-3", _GNU_NOTICE.format("General", "3")),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate("lgpl-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    LicenseTemplate("lgpl-3", _GNU_NOTICE.format("Lesser General", "3")),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    LicenseTemplate(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = (*PHRASES, *NAMES, *NOTICES)
