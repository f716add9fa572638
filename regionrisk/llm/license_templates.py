"""Default licence name and standard notice templates for ``license_scan``."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a licence. If ``key_phrases`` is empty, the full text must match."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


COMMON_NAMES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

OTHER_NAMES = (
    Template("lgpl-name", "lgpl", "Lesser General Public License"),
    Template("agpl-name", "agpl", "Affero General Public License"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template("epl-name", "epl", "Eclipse Public License"),
    Template("bsd-name", "bsd", "BSD License"),
    Template("isc-name", "isc", "ISC License"),
    Template("cc-by-name", "cc-by", "Creative Commons Attribution"),
    Template("cc-by-short", "cc-by", "CC BY 4.0"),
    Template("cc-by-sa-short", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc-short", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd-short", "cc-by-nd", "CC BY-ND"),
    Template("cc0-short", "cc0", "CC0 1.0"),
    Template("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache-tag", "apache", "SPDX-License-Identifier: Apache"),
    Template("gpl-tag", "gpl", "SPDX-License-Identifier: GPL"),
    Template("bsd-tag", "bsd", "SPDX-License-Identifier: BSD"),
    Template("reserved", "all-rights-reserved", "All rights reserved"),
)

# The opening text of each licence's standard notice, with required key phrases that are essential to its meaning.
NOTICES = (
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License",
        ("Apache", "except in compliance"),
    ),
    Template(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("GNU General Public", "redistribute it"),
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee",),
    ),
    Template(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one",
        ("Mozilla Public", "subject to the terms"),
    ),
    Template(
        "zlib-notice",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
        ("including commercial applications", "redistribute it freely"),
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
