"""Wordings by which texts state a licence, by label.

Words are written as the scanner reads them: letters, digits and characters
beyond ASCII, parted by anything else.
"""

# Short phrases; each place where one stands is counted.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

# Notices and names that licences ask to be put in a work, or their opening clause.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files the software to deal in the software without restriction including"
        " without limitation the rights to use copy modify merge publish distribute sublicense and or sell"
        " copies of the software"
    ],
    "apache-2": [
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
        " http www apache org licenses license 2 0"
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided"
        " that the following conditions are met"
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is"
        " hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "gpl": [
        "under the terms of the gnu general public license as published by the free software foundation",
        "under the gnu general public license",
    ],
    "gpl-2": ["gnu general public license version 2"],
    "gpl-3": ["gnu general public license version 3"],
    "lgpl": ["gnu lesser general public license"],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc-by": ["creative commons attribution 4 0 international license"],
    "cc-by-sa": ["creative commons attribution sharealike 4 0 international license"],
    "cc-by-nc": ["creative commons attribution noncommercial 4 0 international license"],
}
