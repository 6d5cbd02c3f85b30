"""Small input tables covering edge cases. All rows and malformed lines are synthetic."""

from datetime import UTC, datetime, timedelta

from shelfwise.sources import layouts

BIG_ID = 2**40 + 1

USERS = [
    (1, "alder, north, usa", "34"),
    (2, "birch,  south ,  usa  ", "34.9"),
    (3, "cedar, , usa", " 51 "),
    (4, "dune, north, usa, earth", "-7.5"),
    (5, "elm, north,\tusa", "20"),
    (6, "fir, north,\xa0usa", "20"),
    (7, " gorse, north, usa", "20"),
    (8, "évora, north, usa", "20"),
    (9, "9 mile, north, usa", "20"),
    (10, ", north, usa", "20"),
    (11, "hazel, north, USA", "20"),
    (12, "ivy, north", "20"),
    (13, "", ""),
    (14, None, "20"),
    (15, "juniper, north, usa", None),
    (16, "kelp, north, usa", "n/a"),
    (17, "larch, north, usa", "NaN"),
    (18, "maple, north, usa", "3.4e1"),
    (19, "nettle, north, usa", "2147483648"),
    (20, "oak, north, usa", "2147483647.9"),
    (21, "pine, north, usa", "34d"),
    (22, "quince, north, usa", "\t34"),
    (23, '"rowan", north, usa', "34\n"),
    (24, "sedge,\twest , usa", "0"),
    (25, "thorn, north, canada", "+40"),
    (26, "unrated, north, usa", "1e400"),
    (27, "vetch, north,", "Infinity"),
    (-3, "willow, north, usa", "-0.5"),
    (BIG_ID, "Alder, north, usa", "60"),
]


def _book(isbn, title, author="Ann Ash", year="1999", publisher="Pike Press"):
    urls = [f"http://covers.invalid/{size}/{isbn}.jpg" for size in "sml"]
    return (isbn, title, author, year, publisher, *urls)


BOOKS = [
    _book("0000000001", "Plain"),
    _book("000000000X", 'Commas, "quotes"; and more', "Bo Birch"),
    _book("000000000x", "Line\nbreak\r\nand\rreturn", "Bo Birch", "1999.0"),
    _book("0000000004", "  padded  ", year="0"),
    _book("0000000005", "Ends in a backslash\\", publisher="N/A"),
    _book("0000000006", "\\N", "NULL", publisher="null"),
    _book("0000000007", "", "", "", ""),
    _book("0000000008", None, None, None),
    _book("0000000009", "No publisher", publisher=None),
    _book("0000000010", "～ wide tilde", "Cy Cedar", "unknown"),
    _book("0000000011", "\U0001f4d6 beyond 16 bits", "Cy Cedar"),
    _book("0000000012", "～ within 16 bits", "Cy Cedar"),
    _book("0000000013", 'long "title" ' * 600),
    _book("0000000014", "Only noted"),
    _book("0000000015", "Only read abroad"),
    _book("0000000016", "Never rated"),
    ("#000000017", "isbn", "title", "2001", '"', None, None, None),
]

_RATED_ISBNS = [
    book[0] for book in BOOKS if book[1] not in ("Only noted", "Never rated")
]

RATINGS = [
    *[(25, isbn, 1 + i % 10) for i, isbn in enumerate(_RATED_ISBNS)],
    *[(1, isbn, 10 - i % 4) for i, isbn in enumerate(_RATED_ISBNS[:11])],
    *[
        (user[0], isbn, (3 * i + 7 * j) % 11)
        for i, user in enumerate(USERS)
        for j, isbn in enumerate(_RATED_ISBNS[:13])
        if user[0] not in (1, 25, 26) and (j == 0 or (i + j) % 3 == 0)
    ],
    *[(2, "0000000001", 7)] * 4,
    (2, "0000000001", 2),
    (2, "0000000014", 0),
    (3, "0000000005", None),
    (None, "0000000001", 5),
    (4, None, 5),
    (None, None, None),
    (4, "", 9),
    (4, " 0000000001", 9),
    (4, '0000000001"', 9),
    (900, "0000000001", 4),
    (901, "0000000001", 0),
]

CHOSEN_USERS = [
    (1,),
    (2,),
    (2,),
    (25,),
    (26,),
    (900,),
    (901,),
    (999,),
    (BIG_ID,),
    (None,),
]


def _event(event_id, user_id, isbn, rating, offset_hours=0):
    start = datetime(2024, 3, 1, tzinfo=UTC)
    rated_at = None if offset_hours is None else start + timedelta(hours=offset_hours)
    return (event_id, user_id, isbn, rating, rated_at, start + timedelta(days=event_id))


RATING_FEED = [
    _event(1, 2, "0000000001", 9.0, 23.99),
    _event(2, 2, "0000000001", 3.0, 24),
    _event(3, 3, "0000000001", 0.0, 5),
    _event(4, 4, "0000000004", 6.0, 7),
    _event(5, 4, "0000000004", 2.0, 7),
    _event(6, None, "0000000001", 5.0),
    _event(7, 4, None, float("nan"), None),
    _event(8, 4, "0000000001", 11.0, None),
    _event(9, 4, "0000000001", None),
    _event(10, 4, "0000000001", float("nan")),
    _event(11, 4, "0000000001", 7.5),
    _event(12, 4, "0000000001", -1.0),
    _event(13, 4, "0000000001", float("inf")),
    _event(14, 4, "0000000001", 1e300),
    _event(15, 777, "unknown", 10.0, 60),
    _event(16, 778, "", 1.0, 100),
    _event(17, 779, "0000000016", -0.0),
    *[_event(20 + i, 1, isbn, 8.0, 30 + i) for i, isbn in enumerate(_RATED_ISBNS[11:])],
    _event(30, 2, "0000000001", 1.0, -500_000),
    _event(31, 3, "0000000001", 8.0, 4),
    _event(1, 2, "0000000001", 9.0, 23.99),
    _event(10, 4, "0000000001", float("nan")),
]


def _income_label(is_high):
    return " hi" if is_high else " lo"


def _person(person_id, age, education_years, race, gender, income):
    capital_gain = 500 if person_id % 7 == 0 else 0
    attributes = (
        " ?",
        " stage",
        education_years,
        " single",
        "",
        " head",
        race,
        gender,
        capital_gain,
        None,
        40,
        None,
    )
    return (person_id, age, *attributes, income)


CENSUS = [
    *[
        _person(
            i,
            20 + i,
            5 + i % 9,
            f" r{i % 3}",
            f" g{i % 2}",
            _income_label(i % 5 < i / 20),
        )
        for i in range(1, 61)
    ],
    *[_person(i, 30, 9, f" rare-{i}", " g0", "lo") for i in range(61, 69)],
    _person(70, None, 9, " r0", " g0", " lo"),
    _person(71, 30, None, " r0", " g0", " hi"),
    _person(72, 30, 9, None, " g0", " lo"),
    _person(73, 30, 9, " r0", None, " lo"),
    _person(74, 30, 9, " r0", " g0", None),
    _person(75, 70, 13, " r1", " g1", None),
    _person(76, 30, 9, " unheard-of", " g0", None),
]

DUMP_FILES = {
    "users_0.csv": [
        layouts.DUMP_USERS.header,
        '"1";"alder, north, usa";"34"',
        '"1";"alder, north, usa";"34"',
        '"1";"birch, , usa";"35"',
        '2;café \\ town, north, usa;"N/A"',
        '"+3";"say \\"hi\\"; ok, north, usa";"n/a"',
        'NULL;"cedar, north, usa";"20"',
        '"4";"dune\x85, north, usa";" NULL"',
        "",
        '"5";"cut off',
        layouts.DUMP_USERS.header,
    ],
    "users_1.csv": [
        layouts.DUMP_USERS.header,
        '"6";"too few"',
        '"7";"too";"many";"fields"',
        '"se"ven";"stray";"1"',
        '"7" ;"space after quote";"1"',
        '"seven";"word";"1"',
        '" 7";"padded";"1"',
        '"9223372036854775807";"elm, north, usa";',
        '"9223372036854775808";"too big";"1"',
        " ",
    ],
    "books_0.csv": [
        layouts.DUMP_BOOKS.header,
        '"001";"One \\"A\\";\\"B\\"";"Åsa";"1999";"Pike &amp; Co";"s";"m";"l"',
        '"001";"One again";"Åsa";"2000";"Pike";NULL;NULL;NULL',
        '"002";"Ends in \\\\";"a\\b";"0";"Pike";"";"m";"l"',
        '"003";"Unpublished";"Bo";"1999";"N/A";"s";"m";"l"',
        ';"No code";"Bo";"1999";"Pike";"s";"m";"l"',
        '"004";"Escaped end\\";"Bo";"1999";"Pike";"s";"m";"l"',
        '"005";"Doubled ""quotes""";"Bo";"1999";"Pike";"s";"m";"l"',
        '"006";"' + 'many \\"escapes\\" ' * 3000 + '";"Bo";"1999";"Pike";"s";"m";"l"',
    ],
    "ratings_0.csv": [
        layouts.DUMP_RATINGS.header,
        *['"1";"001";"8"'] * 3,
        '"1";"002";NULL',
        '"1";"006";"3"',
        '"3";"002";"-2"',
        '"3";"003";"5"',
        '"4";"001";"0"',
        '"4";"006";"007"',
        '"2";"001";"5"',
        'NULL;"001";"5"',
        '"1";"";"5"',
        '"1";"001";"5.0"',
        '"1";"001";"2147483648"',
        ";;",
        layouts.DUMP_USERS.header,
    ],
    "notes_0.csv": ["not one of the three kinds"],
}

_CENSUS_LINE_TEMPLATE = (
    "{}, ?, stage,{}, single, care, head, r0,{},{},0,40, Veldoria,{}"
)

CSV_FILES = {
    "users_0.csv": [
        layouts.CSV_USERS.header,
        "0,1,34.0,alder,north,usa",
        "1,1,35,birch, south,usa",
        'x,4294967297,1e1,"cedar, east",north,canada',
        "3,3,.5,dune,,usa",
        "4,4,,elm,north,usa",
        "5,5,20,too,few",
    ],
    "books_0.csv": [
        layouts.CSV_BOOKS.header,
        '001,"One, ""Two""",Ann,1999,Pike,,m,',
        '001,"One, ""Two""",Ann,1999,Pike,,m,',
        "002,Back\\slash \U0001f4d6,Bo,99999999999999999999,Pike,,,",
        '003,"""",Bo,2001,N/A,,"",',
        "004,Seven fields,Bo,2001,Pike,s,m",
        "005,Nine fields,Bo,2001,Pike,s,m,l,extra",
        "006,Six fields,Bo,2001,Pike,s",
        ",No code,Bo,2001,Pike,,m,",
        '007,Stray " quote,Bo,2001,Pike,s,m,l',
        '008,Fine,Bo,2001,Pike,s,m,"broken later',
        layouts.CSV_BOOKS.header,
    ],
    "ratings_0.csv": [
        layouts.CSV_RATINGS.header,
        *["1,001,8"] * 2,
        '"4294967297","003","0"',
        "3,001,5",
        "4,001,5",
        "1,002,5",
        "1, 001,+5,extra",
        "1,001,five",
        "1,001,",
        ",001,5",
        "1,,5",
        "1,001",
        "",
    ],
    "census_0.csv": [
        layouts.CSV_CENSUS.header,
        *[
            _CENSUS_LINE_TEMPLATE.format(
                20 + i, 5 + i % 9, f" g{i % 2}", 0, _income_label(i % 4 < i / 20)
            )
            for i in range(50)
        ],
        _CENSUS_LINE_TEMPLATE.format("", 9, " g0", 0, " lo"),
        _CENSUS_LINE_TEMPLATE.format(" 30", 9, " g0", 0, " lo"),
        _CENSUS_LINE_TEMPLATE.format(30, 9, " g0", "lots", " lo"),
        _CENSUS_LINE_TEMPLATE.format(30, 9, "", 0, ""),
        _CENSUS_LINE_TEMPLATE.format(30, 9, " g0", 0, " lo,extra"),
    ],
}


def _number_lines(
    files: dict[str, list[str]], encoding: str | None = None
) -> list[tuple]:
    lines = [
        (file_name, line) for file_name, content in files.items() for line in content
    ]
    return [
        (
            line_id,
            file_name.split("_")[0],
            file_name,
            line.encode(encoding) if encoding else line,
        )
        for line_id, (file_name, line) in enumerate(lines, start=1)
    ]


TABLES = {
    "users": USERS,
    "books": BOOKS,
    "ratings": RATINGS,
    "chosen_users": CHOSEN_USERS,
    "rating_feed": RATING_FEED,
    "census": CENSUS,
    "dump_lines": _number_lines(DUMP_FILES, "latin-1"),
    "csv_lines": _number_lines(CSV_FILES),
}
