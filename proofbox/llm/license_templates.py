"""Text templates for the license scanner, each paired with its SPDX identifier.

Includes the licenses' published grants, standard notices and common short-form statements.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""

UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

# GNU licenses as (identifier, name, version).
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses as (abbreviation, name).
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    (ALL_RIGHTS_RESERVED, "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("MIT", MIT_GRANT),
    ("ISC", ISC_GRANT),
    ("BSD-2-Clause", BSD_TWO_CLAUSES),
    ("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", APACHE_NOTICE),
    ("MPL-2.0", MOZILLA_NOTICE),
    ("Unlicense", UNLICENSE_GRANT),
    *(
        template
        for spdx_id, name, version in GNU_LICENSES
        for template in (
            (f"{spdx_id}-only", f"under the {name}, version {version}"),
            (f"{spdx_id}-or-later", f"under the {name}, version {version} or later"),
            (f"{spdx_id}-or-later", GNU_NOTICE.format(name=name, version=version)),
        )
    ),
    *(
        (f"CC-{abbreviation}-4.0", template_text)
        for abbreviation, name in CREATIVE_COMMONS
        for template_text in (
            f"licensed under CC {abbreviation} 4.0",
            f"Creative Commons {name} 4.0",
        )
    ),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in (
            "MIT",
            "ISC",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "Apache-2.0",
            "MPL-2.0",
        )
    ),
)

# Every template must contain a word starting with one of these prefixes.
LICENSE_KEYWORDS = ("licen", "copyright", "reserved", "commons", "unencumbered")

# Words that change a license's meaning or version when added, removed or replaced.
DECISIVE_WORDS = frozenset(
    "not no non never neither nor only except without later lesser affero commercial "
    "noncommercial sharealike noderivatives nc sa nd".split()
)
