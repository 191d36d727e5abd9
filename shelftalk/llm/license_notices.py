"""Default notice templates for license detection."""

_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common names and grant text for each license, keyed by SPDX identifier where one exists.
NOTICES = {
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, Version 2.0",
    ],
    "GPL": ["under the terms of the GNU General Public License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL": ["GNU Lesser General Public License"],
    "AGPL": ["GNU Affero General Public License"],
    "GFDL": ["GNU Free Documentation License"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {name} 4.0"]
        for code, name in _CREATIVE_COMMONS_VARIANTS.items()
    },
    "All-Rights-Reserved": ["All rights reserved"],
}
