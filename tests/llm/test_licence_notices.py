"""Licences are recognised by their original notices, bare and in comments."""

from shelfline.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
HOPE = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
GPL2 = GPL3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
BSD2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD3 = BSD2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
RESERVED_BSD3 = "All rights reserved.\n\n" + BSD3.replace("the copyright holder", "Example Labs, Inc.")
BSD4 = BSD2 + """
3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Example Labs.
""" + BSD3[len(BSD2):].replace("3.", "4.")
LGPL = (GPL2 + HOPE).replace("version 2", "version 2.1").replace("GNU General", "GNU Lesser General").replace("This program", "This library")
AGPL = (GPL3 + HOPE).replace("GNU General", "GNU Affero General")
KERNEL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
NOTICES = [
    (MIT + AS_IS, "MIT"), (MIT, "MIT"), ("Released under the MIT License.", "MIT"),
    (APACHE, "Apache-2.0"), ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    (GPL3 + HOPE, "GPL-3.0-or-later"), (GPL3, "GPL-3.0-or-later"), (GPL2 + HOPE, "GPL-2.0-or-later"), (GPL2, "GPL-2.0-or-later"),
    (KERNEL, "GPL-2.0-only"), ("GNU General Public License, version 3.", "GPL-3.0"), (LGPL, "LGPL-2.1-or-later"), (AGPL, "AGPL-3.0-or-later"),
    (BSD4, "BSD-4-Clause"), (BSD3, "BSD-3-Clause"), (RESERVED_BSD3, "BSD-3-Clause"), (BSD2, "BSD-2-Clause"),
    ("All rights reserved.\n\n" + BSD2, "BSD-2-Clause"), (ISC, "ISC"), (ISC.split(", provided")[0] + ".", "0BSD"), (MPL, "MPL-2.0"), (ZLIB, "Zlib"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"), ("Eclipse Public License v2.0", "EPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This work is licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("This work is licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
    ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"), ("All rights reserved.", "All-rights-reserved"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
]


def test_original_notices(spark):
    rows, want = [], {}
    for notice, licence in NOTICES:
        for first, mark, last in (("", "", ""), ("", "# ", ""), ("", "// ", ""), ("/*\n", " * ", "\n */\nint x;")):
            lines = "\n".join((mark + line).rstrip() for line in ["Copyright 2020 A. Writer", "", *notice.splitlines()])
            want[len(rows)] = [licence]
            rows.append((len(rows), first + lines + last))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == want


def test_several_licences_stand_in_the_order_of_the_text(spark):
    text = f"{GPL3}\nSome words.\n\nLicensed under CC BY 3.0.\n\nLicensed under CC BY 4.0.\n\n{MIT}\nAll rights reserved."
    found = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert found.first().licences == ["GPL-3.0-or-later", "CC-BY-3.0", "CC-BY-4.0", "MIT", "All-rights-reserved"]
