"""Wording by which texts state their license, as templates for :mod:`tamiz.llm.licenses`.

``<<optional>> ... <<end>>`` may be left out; ``<<any 0-5>>`` stands for that many words of any kind.
"""

#: Short phrases that name a license by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of <<any 1-4>> and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be
        included in all copies or substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies."""),
    ("bsd-2-clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>>
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("bsd-3-clause", """Neither the name of <<any 1-12>> nor the names of <<any 1-2>> contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""),
    ("apache-2", "Licensed under <<optional>>the<<end>> Apache License<<optional>>,<<end>> <<optional>>Version<<end>> 2"),
    ("gpl-2-or-later", """GNU General Public License as published by the Free Software Foundation; either version 2 of the
        License, or (at your option) any later version"""),
    ("gpl-3-or-later", """GNU General Public License as published by the Free Software Foundation; either version 3 of the
        License, or (at your option) any later version"""),
    ("gpl-2", "under the <<optional>>terms of the<<end>> GNU General Public License, <<optional>>version<<end>> 2"),
    ("gpl-3", "under the <<optional>>terms of the<<end>> GNU General Public License, <<optional>>version<<end>> 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, <<optional>>v.<<end>> 2"),
    ("cc-by", """under a Creative Commons Attribution <<optional>>1.0<<end>> <<optional>>2.0<<end>> <<optional>>3.0<<end>>
        <<optional>>4.0<<end>> <<optional>>International<<end>> License"""),
    ("cc-by-nc", "under a Creative Commons Attribution NonCommercial <<any 0-3>> License"),
    ("cc-by-sa", "under a Creative Commons Attribution ShareAlike <<any 0-3>> License"),
]
