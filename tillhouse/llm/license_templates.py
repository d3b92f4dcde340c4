"""Notice templates for common licences, labelled with their SPDX identifiers."""

# Regex over lowercase text for the cue keywords. Every licence notice contains at least one.
CUE_PATTERN = r"licen[cs]|rights reserved|public domain|permission|redistribut|creative commons|\bcc by\b|\bcc0\b"

# A notice that differs from its template in one of these words, or in a number, has a different meaning.
DECISIVE_WORDS = frozenset(
    "no not never non without except only lesser library affero nc nd sa commercial noncommercial noderivatives "
    "sharealike".split()
)

# Opening sentences of licence texts and of their standard file headers.
_LICENSE_TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
]

# Short notices. The leading verb is omitted because it varies.
_NOTICES = [
    ("MIT", "under the MIT License"),
    ("ISC", "under the ISC License"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("MPL-2.0", "under the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "under CC0 1.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]

# GNU licences as (SPDX identifier, title, version).
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_GNU_TEMPLATES = [
    "under the {title}, version {version}",
    "under the terms of the {title} as published by the Free Software Foundation, either version {version} of the "
    "License",
]

# Creative Commons licences as (abbreviation, full name).
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_CREATIVE_COMMONS_TEMPLATES = [
    "under CC {short} 4.0",
    "Creative Commons {full} 4.0 International",
]

TEMPLATES = (
    *_LICENSE_TEXTS,
    *_NOTICES,
    *(
        (spdx_id, template.format(title=title, version=version))
        for spdx_id, title, version in _GNU_LICENSES
        for template in _GNU_TEMPLATES
    ),
    *(
        (f"CC-{short_name}-4.0", template.format(short=short_name, full=full_name))
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES
        for template in _CREATIVE_COMMONS_TEMPLATES
    ),
)
