"""A synthetic golden bulletin that exercises every report rule and is small enough to verify by hand."""


def _make_product_record(products, **fields):
    return {"ProductID": products, **fields}


def _make_described_record(products, description, **fields):
    return _make_product_record(products, Description={"Value": description}, **fields)


_FIRST_REVISION = {"Number": "1", "Date": "2022-04-12"}

_MAIN_PRODUCTS = [
    {"ProductID": "100", "Value": "OS A"},
    {"ProductID": "200", "Value": 'OS B, "x64"'},
    {"ProductID": "100-200", "Value": "OS add-on"},
    {"ProductID": "300"},
    {"ProductID": "400", "Value": "OS C"},
]
_PRODUCT_FAMILIES = [
    {"Name": "Windows", "Items": _MAIN_PRODUCTS},
    {"Name": "Tools", "Items": [{"ProductID": "900", "Value": "Editor"}]},
    {"Name": "windows", "Items": [{"ProductID": "901", "Value": "Wrong case"}]},
    {"Name": "Empty", "Items": []},
]
GOLDEN_PRODUCT_TREE = {"Branch": [{"Items": _PRODUCT_FAMILIES}]}

GOLDEN_ENTRIES = [
    {
        "CVE": "CVE-0",
        "Title": {"Value": "Before the window"},
        "RevisionHistory": [_FIRST_REVISION],
        "ProductStatuses": [_make_product_record(["100"], Type=3)],
        "CVSSScoreSets": [_make_product_record(["100"], BaseScore=5.0)],
        "Threats": [_make_described_record(["100"], "T0")],
        "Remediations": [_make_described_record(["100"], "KB0")],
    },
    {
        "CVE": "CVE-1",
        "Title": {"Value": "Many children"},
        "Acknowledgments": [{"Name": "anon"}],
        "Notes": [{"Value": "n1"}, {"Value": "n2"}],
        "RevisionHistory": [_FIRST_REVISION, {"Number": "2", "Date": "2022-04-19"}],
        "ProductStatuses": [_make_product_record(["100", "200"], Type=3)],
        "CVSSScoreSets": [
            _make_product_record(["100"], BaseScore=9.8),
            _make_product_record(["200"], BaseScore=7.5),
            _make_product_record(["100", "200"], BaseScore=6.1),
            _make_product_record(["300"], BaseScore=4.0),
        ],
        "Threats": [
            _make_described_record(["100"], "T1a"),
            _make_described_record(["100"], "T1b"),
            _make_described_record(["300"], "T1c"),
            _make_described_record(None, "T1 general"),
        ],
        "Remediations": [
            _make_described_record(["100", "200", "300"], "KB1", AffectedFiles=[]),
            _make_described_record(
                ["100"], "KB1", AffectedFiles=[{"FileName": "a.bin"}]
            ),
            _make_described_record([], "Workaround"),
        ],
    },
    {
        "CVE": "CVE-2",
        "Title": {},
        "Notes": [{"Value": "n3"}],
        "RevisionHistory": [_FIRST_REVISION],
        "ProductStatuses": [],
        "CVSSScoreSets": [
            _make_product_record(["100"], BaseScore=8.8),
            _make_product_record(["100-200"], BaseScore=3.3),
            _make_product_record(["900"], BaseScore=7.0),
        ],
        "Threats": [
            _make_described_record(["100"], "T2a"),
            _make_described_record(["100-200"], "T2b"),
            _make_described_record(["900"], "T2c"),
        ],
        "Remediations": [
            _make_described_record(["100", "100-200", "900"], "KB2"),
            _make_described_record(["400"], "KB3"),
        ],
    },
    {
        "CVE": "CVE-3",
        "Title": {"Value": "After the window, unscored"},
        "RevisionHistory": [_FIRST_REVISION],
        "CVSSScoreSets": [],
        "Threats": [_make_described_record(["100"], "T3")],
        "Remediations": [_make_described_record(["100"], "KB4")],
    },
]
