"""Reference text for training the license classifier and validating its predictions."""

# Maps each family to (common license names, boilerplate phrases from the license texts).
LICENSE_FAMILIES = {
    "AGPL": (["GNU Affero General Public License", "Affero GPL", "AGPL", "AGPLv3"], []),
    "Apache": (
        ["Apache License", "Apache Software License", "Apache-2.0"],
        [
            "www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation",
        ],
    ),
    "BSD": (
        ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
        ["Redistribution and use in source and binary forms"],
    ),
    "CC-BY": (["CC BY", "Creative Commons Attribution"], []),
    "CC-BY-NC": (
        [
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ],
        [],
    ),
    "CC-BY-ND": (["CC BY-ND", "Creative Commons Attribution-NoDerivatives"], []),
    "CC-BY-SA": (["CC BY-SA", "Creative Commons Attribution-ShareAlike"], []),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"], []),
    "LGPL": (
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ],
        [],
    ),
    "MIT": (
        ["MIT License", "MIT Licence", "Expat License"],
        [
            "Permission is hereby granted, free of charge, to any person",
            "SPDX-License-Identifier: MIT",
            "License: MIT",
        ],
    ),
    "MPL": (["Mozilla Public License", "MPL-2.0"], ["mozilla.org/MPL/2.0"]),
    "proprietary": (
        [],
        [
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
            "Tous droits réservés",
            "Proprietary and confidential",
            "No part of this publication may be reproduced",
        ],
    ),
    "public-domain": (
        ["CC0", "Creative Commons Zero", "Unlicense"],
        ["released into the public domain", "dedicated to the public domain"],
    ),
}

# Licenses outside the families above.
OTHER_LICENSE_NAMES = [
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Database License",
    "SIL Open Font License",
    "commercial license",
    "license",
]

# License grant sentences, with a placeholder for the license name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is available under {}. See the LICENSE file for details.",
    "Use of this source code is governed by {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "SPDX-License-Identifier: {}",
]

VERSION_SUFFIXES = [
    "",
    "",
    " 4.0",
    " 3.0",
    ", Version 2.0",
    ", version 3",
    " v2",
    " 4.0 International",
]

# Hard negatives: sentences that use licensing vocabulary without declaring a license.
NEGATIVE_EXAMPLES = [
    "You need a license to drive, and a fishing license must be renewed.",
    "The shop is licensed to sell wine and holds a commercial license.",
    "A licensed doctor may work in any hospital, but can lose that licence.",
    "They studied at MIT and later joined the Apache Software Foundation.",
    "Wir fahren mit dem Zug, und alle haben die gleichen Rechte.",
    "The Apache server and the Mozilla browser both run on BSD and on GNU systems.",
    "The library is open to the general public, free of charge.",
    "All seats are reserved, and all people have equal rights.",
    "The prisoner was released under the terms of the treaty.",
    "Version 2.0 of this software is available, and version 3 is under way.",
    "This work is a creative study of the commons, written by two authors.",
    "The source code of this project is distributed in one file. See the text for details.",
    "Permission is granted to any person who applies under the additional rules.",
    "No part of the public domain name may be used, nor can you modify it.",
    "Todos los días, tous les droits de la personne.",
]
