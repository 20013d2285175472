"""Signatures of licences in normalised text: words in lower case with single spaces and no punctuation."""

#: Name of the licence, whole words of which every match has one, and the pattern of its name.
NAMES = [
    ("0bsd", "bsd 0bsd", r"(?:0 ?bsd|bsd (?:0 clause|zero clause))"),
    ("afl-3.0", "academic", r"academic free license(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl-3.0", "agpl agpl3 agplv3", r"agpl(?: ?v?3(?: 0)?)?"),
    ("apache-1.0", "apache", r"apache(?: software)? license version 1 0"),
    ("apache-1.1", "apache", r"apache(?: software)? license version 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? license(?: version)? v?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("artistic-1.0", "artistic", r"artistic license(?: version)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("beerware", "beerware", r"beerware(?: license)?"),
    ("blueoak-1.0.0", "oak", r"blue oak model license"),
    ("bsd-1-clause", "bsd", r"(?:bsd 1 clause|1 clause bsd)"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1(?: 0)?)?"),
    ("busl-1.1", "business", r"business source license(?: version)?(?: 1(?: 1)?)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-pdm", "public", r"public domain (?:mark|dedication)"),
    ("cddl-1.0", "cddl", r"cddl(?: 1 0)?"),
    ("cddl-1.1", "cddl", r"cddl 1 1"),
    ("cddl", "common", r"common development and distribution license"),
    ("cecill-2.1", "cecill", r"cecill(?: free software license)?(?: 2(?: 1)?)?"),
    ("cpal-1.0", "common", r"common public attribution license"),
    ("cpl-1.0", "common", r"common public license"),
    ("ecl-2.0", "educational", r"educational community license"),
    ("elastic-2.0", "elastic", r"elastic license(?: 2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version)?(?: v?1(?: 0)?)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version)? v?2(?: 0)?"),
    ("eupl-1.2", "eupl", r"eupl(?: 1 2)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e"),
    ("gfdl-1.3", "gfdl", r"gfdl(?: 1 [123])?"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation license"),
    ("gpl-1.0", "general", r"(?<!lesser )(?<!affero )general public license version 1"),
    ("gpl-2.0", "general", r"(?<!lesser )(?<!affero )general public license(?: as published by the free software foundation)?(?: either)? version 2"),
    ("gpl-2.0", "gpl gpl2 gplv2", r"gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "general", r"(?<!lesser )(?<!affero )general public license(?: as published by the free software foundation)?(?: either)? version 3"),
    ("gpl-3.0", "gpl gpl3 gplv3", r"gpl ?v?3(?: 0)?"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("isc", "isc", r"isc license"),
    ("lgpl-2.0", "library", r"library general public license"),
    ("lgpl-2.1", "lesser", r"lesser general public license(?: version)? v?2(?: 1)?"),
    ("lgpl-3.0", "lesser", r"lesser general public license(?: version)? v?3(?: 0)?"),
    ("lgpl", "lesser", r"lesser general public license"),
    ("lgpl", "lgpl lgpl2 lgpl3 lgplv2 lgplv3", r"lgpl(?: ?v?[23](?: [01])?)?"),
    ("lppl-1.3c", "latex", r"latex project public license"),
    ("mit", "mit", r"mit(?: x11)? license"),
    ("mpl-1.0", "mozilla", r"mozilla public license(?: version)? 1 0"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version)? 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version)? v?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license"),
    ("odc-by-1.0", "commons", r"open data commons attribution license"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("openssl", "openssl", r"openssl license"),
    ("osl-3.0", "open", r"open software license(?: version)?(?: v?3(?: 0)?)?"),
    ("php-3.01", "php", r"php license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2.0", "python", r"python software foundation license"),
    ("sspl-1.0", "server", r"server side public license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal", r"universal permissive license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11 license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", r"zope public license"),
]

#: Sentences that stand in the text of one licence, or of one family, in the same form.
TEXTS = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license is a free copyleft license for software and other kinds of works"),
    ("apache-2.0", "contributor", r"subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("cc0-1.0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("epl-2.0", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("gpl-2.0", "licenses", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "copyleft", r"(?<!affero )general public license is a free copyleft license for software and other kinds of works"),
    ("isc", "permission", r"permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("lgpl-2.1", "lesser", r"lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "lesser", r"lesser general public license incorporates the terms and conditions of version 3"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented"),
]

#: Creative Commons licences, as the abbreviation and the long name of their terms. Versions follow either.
CREATIVE_COMMONS = [
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nd", "attribution no ?deriv(?:ative)?s?"),
    ("by-nc", "attribution non ?commercial"),
    ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
]
CREATIVE_COMMONS_VERSIONS = ["", "1.0", "2.0", "2.5", "3.0", "4.0"]

#: Words that grant a licence, before its name.
GRANT = r"(?:licensed|released|distributed|published|available|redistribute it) (?:and or modify it )?under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"


def rules() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and weight of every signature; the weight is also its priority.

    Each licence can be stated by an SPDX identifier, granted, given by its text, or only named. A signature with several keywords is
    listed with each of them.
    """
    names = list(NAMES)
    for terms, long_name in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            label = "-".join(filter(None, ("cc", terms, version)))
            number = version and " " + version.replace(".", " ")
            names += [(label, "cc", f"cc {terms.replace('-', ' ')}{number}"),
                      (label, "creative", f"creative commons {long_name}(?: international| unported)?{number}")]
    found = {(label, "spdx", f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}", 1.0) for label, _, _ in names}
    found |= {(label, word, GRANT + name, 0.9) for label, words, name in names for word in words.split()}
    found |= {(label, word, name, 0.6) for label, words, name in names for word in words.split()}
    found |= {(label, word, sentence, 0.8) for label, word, sentence in TEXTS}
    return sorted(found)
