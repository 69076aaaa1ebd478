"""Names of licences and wordings of notices, by family, and sentences that only look like a
notice. They train the paragraph classifier; names and wordings also confirm what it finds.
Everything is in lower case with single spaces between words."""

#: Names by which a notice calls a licence. A name that is part of a longer one of another
#: family stands for that other family there.
NAMES = {
    "Apache-2.0": ["apache license", "apache licence", "apache 2 0", "apache license version 2 0", "apache software license"],
    "MIT": ["mit license", "mit licence", "mit x11", "x11 license", "expat license", "identifier mit", "under mit", "terms of the mit"],
    "GPL": ["gnu general public license", "gnu gpl", "gplv2", "gplv3", "gpl 2 0", "gpl 3 0", "gpl v2", "gpl v3", "gpl version 2", "gpl version 3", "under the gpl"],
    "LGPL": ["gnu lesser general public license", "gnu library general public license", "gnu lesser gpl", "gnu lgpl", "lgplv3", "lgplv2", "lgpl 2 1", "lgpl 3 0",
             "lgpl", "lesser gpl"],
    "AGPL": ["gnu affero general public license", "gnu affero gpl", "gnu agpl", "agplv3", "agpl 3 0", "agpl", "affero gpl"],
    "MPL": ["mozilla public license", "mozilla public license version 2 0", "mpl 2 0", "mpl 1 1", "mplv2"],
    "BSD": ["bsd license", "bsd licence", "bsd 3 clause", "bsd 2 clause", "bsd 3 clause license", "bsd 2 clause license", "new bsd license", "bsd style license"],
    "CC-BY": ["cc by", "cc by 4 0", "cc by 3 0", "creative commons attribution", "creative commons attribution 4 0 international license"],
    "CC-BY-SA": ["cc by sa", "cc by sa 4 0", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "CC-BY-ND": ["cc by nd", "cc by nd 4 0", "creative commons attribution noderivatives", "creative commons attribution noderivs",
                 "creative commons attribution no derivatives"],
    "CC-BY-NC": ["cc by nc", "cc by nc 4 0", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "CC-BY-NC-SA": ["cc by nc sa", "cc by nc sa 4 0", "creative commons attribution noncommercial sharealike",
                    "creative commons attribution non commercial share alike"],
    "CC-BY-NC-ND": ["cc by nc nd", "cc by nc nd 4 0", "creative commons attribution noncommercial noderivatives",
                    "creative commons attribution non commercial no derivatives"],
    "Public domain": ["cc0", "cc0 1 0", "cc0 1 0 universal", "public domain", "the unlicense"],
    "All rights reserved": ["all rights reserved"],
}

#: How notices speak of a licence by name.
FRAMES = ["licensed under {}", "licensed under the {}", "released under the {}", "released under the terms of the {}", "distributed under {} or later",
          "distributed under the {}", "this work is licensed under a {}", "this program is available under the {} see the file license", "spdx license identifier {}",
          "copyright 2019 by the authors licensed under the {}"]

#: Notices that give the terms without a name.
WORDINGS = {
    "Apache-2.0": ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"],
    "MIT": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "GPL": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"],
    "BSD": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "Public domain": ["this is free and unencumbered software released into the public domain", "this work is dedicated to the public domain"],
    "All rights reserved": ["all rights reserved", "copyright 2020 all rights reserved", "copyright c 2019 jane doe all rights reserved",
                            "all rights reserved no part of this book may be copied without permission of the publisher"],
}

#: Names of licences of no known family, for the same frames.
OTHER_NAMES = ["eclipse public license", "artistic license", "european union public licence", "boost software license", "zlib license", "sun binary code license",
               "common development and distribution license", "cddl 1 0", "epl 2 0", "open government licence", "commercial license", "vendor license agreement",
               "open database license", "isc license", "python software foundation license", "ofl 1 1", "academic free license", "custom license version 2 0"]

#: Notices of no known family, and denials.
OTHER = ["some rights reserved", "copyright 2020 jane doe", "2020 jane doe copyright", "copyright c 2018 the authors", "c 2021 example company", "2020 jane doe",
         "copyright by the author who asks for a fee for each use", "the software comes without any warranty and under a commercial license agreement",
         "this licence is granted to one person and may not be passed on", "this file is not licensed under the gnu general public license",
         "this work is not released under the mit license", "this code is not licensed under the apache license", "not licensed under {}"]

#: What turns a notice into a denial.
DENIALS = ["not licensed", "not released", "not distributed", "not available", "not covered", "not under", "never licensed", "never released", "no longer licensed",
           "no longer released", "no longer available"]

#: Sentences with words of notices that are none.
PROSE = ["her driving license was renewed last week", "her driving license was renewed today and all were glad",
         "the restaurant lost its license to sell wine after version two of the rules came out", "you need permission from your teacher to leave the room",
         "all rights of a tenant end when the license does", "public parks are the domain of the city council released from taxes",
         "the redistribution of income was the subject of the general election", "fishing under a general license is allowed in this work area",
         "all seats were reserved", "the table was reserved for all of us", "students at mit released a study of the apache people",
         "the general public may use the library free of charge", "the software was distributed to any person in the office", "he is free to use this file",
         "the work is done and the conditions are met", "it was under the table in the end", "this is the end of the first part of the story",
         "the city and the people of the north", "we went to the house by the sea and had a good time", "in 2020 the company made a profit of 4 0 million",
         "version 2 0 of the program was released in may 2019", "the source of the river is in the mountains", "a copy of the book is in the library"]

#: Words that notices share with all prose; training mixes them with words of no meaning.
COMMON_WORDS = ("a about all and any are as at be but by can copy de die en end et file for free from has have he if in is it le may no not of on or out person "
                "program she so some software that the their they this time to und use version was we were which will with work year you 1 2 3 4 10 2019 2020").split()
