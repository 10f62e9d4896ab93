"""Reference text used to train the licence classifier and to validate its predictions."""

UNKNOWN = "unknown"

# Names and SPDX identifiers for each licence family. The unknown class holds licences outside the listed families.
NAMES = {
    UNKNOWN: (
        "Artistic License",
        "Boost Software License",
        "Business Source License",
        "CDDL-1.0",
        "Common Development and Distribution License",
        "European Union Public License",
        "GNU Free Documentation License",
        "LicenseRef",
        "Microsoft Public License",
        "Python Software Foundation License",
        "SIL Open Font License",
        "Zlib",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "Affero General Public License",
        "Affero GPL",
        "GNU AGPL",
        "AGPL license",
        "AGPL-3.0-only",
        "AGPLv3",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache 2.0 license",
        "Apache 2",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "2-clause BSD license",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "Creative Commons BY",
        "CC BY license",
        "CC-BY-3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "Creative Commons Attribution Non-Commercial",
        "Creative Commons BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA license",
        "CC-BY-NC-ND-4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs License",
        "Creative Commons BY-ND",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-Share Alike License",
        "Creative Commons BY-SA",
        "CC BY-SA license",
        "CC-BY-SA-4.0",
    ),
    "EPL": (
        "Eclipse Public License 2.0",
        "Eclipse Public License v1.0",
        "EPL license",
        "EPL-2.0",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "General Public License",
        "GNU GPL",
        "GPL license",
        "GPL-2.0-or-later",
        "GPLv2",
        "GNU GPLv2",
    ),
    "ISC": ("ISC License", "ISC-style license", "ISC"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Lesser General Public License, version 3",
        "GNU Lesser GPL",
        "GNU LGPL",
        "LGPL license",
        "LGPL-2.1-only",
        "LGPLv2.1",
    ),
    "MIT": (
        "MIT License",
        "MIT License (MIT)",
        "MIT-style license",
        "Expat license",
        "MIT",
    ),
    "MPL": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "MPL license",
        "MPL-2.0",
        "MPLv2",
    ),
    "proprietary": ("proprietary license", "Proprietary"),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0-1.0",
        "Creative Commons Zero",
        "Unlicense",
        "Public Domain",
    ),
}

# Generic terms that can appear in place of a licence name but do not identify a licence.
GENERIC_NAMES = (
    "License",
    "same license",
    "separate commercial agreement",
    "Example Community License",
)

# Words that a notice may omit from a licence name.
OPTIONAL_WORDS = (
    "clause",
    "international",
    "later",
    "license",
    "only",
    "or",
    "style",
    "universal",
    "v",
    "version",
)

# Sentences unique to each family, taken from its published text or standard header.
PASSAGES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
        "Sections 1 through 9 of this document.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "EPL": (
        "The accompanying program is provided under the terms of this Eclipse Public License.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
        '"Covered Software" means Source Code Form to which the initial Contributor has attached the notice in '
        "Exhibit A",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "placed in the public domain",
        "released into the public domain",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
        "surrenders all of Affirmer's Copyright and Related Rights",
    ),
}

# Templates for granting a named licence: either a verb plus any linking phrase, or a complete grant phrase. Both
# forms follow a subject and can be negated.
VERBS = (
    "licensed",
    "released",
    "distributed",
    "made available",
    "shared",
    "published",
    "provided",
    "offered",
    "open source and available",
    "licensed to you",
    "free software",
    "used",
    "freely redistributable",
    "contributed",
    "supplied to the public",
)
LINKING_PHRASES = (
    "under the {}",
    "under {}",
    "under the terms of the {}",
    "under the terms and conditions of the {}",
)
GRANTS = (
    "covered by the {}",
    "subject to the {}",
    "governed by a {}",
    "{}-licensed",
    "subject to the terms of the {}",
    "licensed as {}",
    "licensed with the {}",
    "{}-licensed software",
    "governed by the terms of the {}",
    "{} licensed, like the rest",
)
SUBJECTS = (
    "",
    "",
    "This file is",
    "This software is",
    "The library is",
    "All images are",
    "The text is",
    "It is",
)
NEGATIONS = ("not", "not", "not", "no longer", "never", "isn't", "neither")

# Templates for licence tags and other standalone notices.
TAGS = (
    "SPDX-License-Identifier: {}",
    'license = "{}"',
    "License :: OSI Approved :: {}",
    "You may use, copy and redistribute it under the terms of the {}",
    "Code license - {}",
    "@license {}",
    "Licensing: {}",
    "The license is {}",
    "We license our work under the {}",
    "You can reuse this under {}",
)
TITLES = (
    "The {}",
    "{}",
    "{} Version 2, June 1991",
    "{} Copyright (c) The Authors",
    "{} Version 1.0",
)

# Templates that mention a licence without granting it.
MENTIONS = (
    "It is compatible with the {}",
    "Choose a free software license, such as the {}",
    "Unlike the {}, this license has no such condition",
    "What is the difference between the {} and other licenses?",
    "The court discussed the {} at length",
    "See the {} for more details",
    "It was inspired by the {}",
    "The {} was written by lawyers and is often criticized",
    "A comparison of the {} with its rivals",
    "Many people dislike the {}",
    '"Other License" means either the {} or any later versions of those licenses',
    "If it were released under the {}, we could use it",
    "The {} does not permit that, and it requires more",
    "Do not submit code that is licensed under the {}",
    "Why did you choose the {}?",
    "The license steward may publish revised or new versions of the {} from time to time",
    "This article explains the history of the {}",
    "We cannot distribute it under the {}",
    "Should I release my work under the {}?",
    "It is similar to the {} but shorter",
    "You have permission to link or combine any covered work with a work licensed under the {}",
    "It is incompatible with the ordinary {}, which is a copyleft license",
    "Here is the {} again",
    "Then came the {}",
    "Our lawyers read the {} and had questions",
    "A note on the {}",
    "The {} is popular",
    "That is more than the {} allows",
    "Those who know the {} agree",
    "Students compare the {} with other licenses",
)

# Boilerplate that often precedes or follows a notice and does not affect its family.
HEADINGS = (
    "",
    "",
    "",
    "Copyright (c) The Authors.",
    "Copyright (c) The Authors. All rights reserved.",
    "Example.",
)
ENDINGS = (
    "",
    "",
    "",
    "or later",
    "only",
    "or any later version",
    "by its authors, except where stated",
    "that can be found in the LICENSE file",
    "; see the file COPYING for details",
    "; you may not use this file except in compliance with the License. You may obtain a copy of the License at",
)

# Hard negatives: sentences that share vocabulary with notices or appear in many licences, but grant none of them.
OTHER_SENTENCES = (
    "She studied at MIT and works on free software.",
    "The Apache server writes one log file for each day.",
    "A gnu is a large antelope, and the general public may see one in the zoo.",
    "You may not drive without a license, and a licensed driver must carry it.",
    "The pub is licensed under the laws of the state.",
    "The site runs under Apache on a BSD system.",
    "He worked under a professor at MIT, which licensed the patent to a company.",
    "Version 2.0 was released in May, and version 3 will follow.",
    "All seats are reserved, and all passengers have equal rights.",
    "The House of Commons praised the creative work of the foundation.",
    "Use of this program is subject to the following conditions.",
    "No part of the source code was published, and permission to copy it was not granted.",
    "The eclipse was visible to any person, free of charge.",
    "The domain is public, and this file is available in text and binary forms.",
    "The book was published by MIT Press.",
    "The camera stores its images in a proprietary format.",
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not "
    "allowed.",
    'The software is provided "as is", without warranty of any kind, express or implied.',
    "This program is distributed in the hope that it will be useful, but without any warranty.",
    "Any attempt otherwise to copy, modify or sublicense it will terminate your rights under this License.",
    "You may copy and distribute the work under the terms of this License, provided that you keep all notices.",
    "If the work does not specify a version number of this License, you may choose any version ever published by "
    "the Free Software Foundation.",
)

# Stop words that carry no signal, either alone or in combination with each other.
FUNCTION_WORDS = tuple(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)
