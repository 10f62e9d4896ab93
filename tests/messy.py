"""Generate random test tables with frequent data quality defects of every kind. All content, valid or corrupt, is synthetic."""

import json
from random import Random

from tests.builders import at

MONTHS = (
    ["2022-Apr"] * 6
    + ["2022-May"] * 2
    + ["2022-Jan", "2022-Sep", "2023-Feb", "2024-Jan"]
)
MONTHS += ["2022-apr", "2022-Apr ", "2022-Apr\n", "007", "a/b=c%41", ""]
PRODUCT_IDS = [
    "100",
    "100",
    "100",
    "200",
    "200",
    "0100",
    "100-200",
    "100; 200",
    "300",
    "é",
    'q"',
    "",
    None,
]
CVES = [f"CVE-{number}" for number in range(14)] + ["cve-1", " CVE-2 ", "", None, None]
FIX_IDS = [f"FX{number}" for number in range(14)] + [
    " FX1",
    "\U0001f600",
    "￮",
    "",
    None,
]
PRODUCT_FAMILIES = ["Windows"] * 5 + ["windows", "Windows ", "Tools", "ALL", "", None]
TEXTS = [
    "plain",
    "Heap BUFFER, heap",
    'say "hi", go',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nend",
    "cr\rend",
    " pad ",
]
TEXTS += ["<b>network</b>heaps", "networK é教", '\\"', "#note", "NULL", "", None]
DATES = [
    "2022-04-12T08:00:00",
    "2022-04-30",
    "2022-03-01Z",
    "2022-06-15",
    "2022-02-30",
    "2022-4-1",
    "soon",
    "",
    None,
]
REVISION_NUMBERS = [
    "1",
    "1.0",
    "1.9",
    "1.10",
    "2",
    "02.0",
    "1.2.3",
    "1234567890",
    "1.0\n",
    "v1",
    "",
    None,
]
BUILD_NUMBERS = [
    "2.1.100",
    "2.1.99.5",
    "2.1.100.0",
    "02.1.100",
    "3",
    "1.2.3.4.5",
    "9.9\n",
    "٣",
    "9999999999",
    "",
    None,
]
CVSS_SCORES = [9.8, 9.0, 8.99, 7.0, 7.8, 4.0, 3.9, 0.0, 10.0, 11.5, -1.0, None]
TYPE_CODES = [0, 0, 1, 2, 2, 2, 3, 3, 4, 99, None]
CVSS_VECTORS = [
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "CVSS:3.1/AV:L/AC:L/PR:N/UI:R/S:U/C:H/I:H/A:H/E:U\nmore",
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H/",
    "CVSS:3.1/AV:P/AC:H/PR:H/UI:R/S:C/C:N/I:N/A:N",
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H\n",
    "CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "",
    None,
]
THREAT_TEXTS = [
    "Code Execution",
    " spoofing ",
    "TAMPERING",
    "Disclosed:No;Exploited:Yes",
    "exploited: no;",
    "",
    None,
]
THREAT_TEXTS += ["Disclosed: Yes;Exploited:Yesterday"]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>down</html>",
    '{"ProductTree": {}',
    '{"Vulnerability": []}',
]
MALFORMED_BODIES += [
    '{"ProductTree": {}}',
    '{"ProductTree": {}, "Vulnerability": []} trailing',
]


class _MessyDataGenerator(Random):
    def some(self, factory, max_size):
        if self.random() < 0.12:
            return self.choice([None, []])
        return [
            None if self.random() < 0.05 else factory()
            for _ in range(self.randint((max_size + 1) // 2, max_size))
        ]

    def value(self, choices):
        return None if self.random() < 0.1 else {"Value": self.choice(choices)}

    def ids(self):
        return self.choice(
            [
                None,
                [],
                *[[self.choice(PRODUCT_IDS)]] * 6,
                self.choices(PRODUCT_IDS, k=2),
                self.choices(PRODUCT_IDS, k=4),
            ]
        )

    def typed(self, **fields):
        return {"ProductID": self.ids(), "Type": self.choice(TYPE_CODES), **fields}

    def remediation(self):
        if self.random() < 0.3:
            return self.typed(Description=self.choice([None, {"Value": None}]))
        superseded_ids = self.choice([",", "; ", " ,;"]).join(
            filter(None, self.choices(FIX_IDS, k=self.choice([0, 1, 1, 2])))
        )
        return self.typed(
            Description=self.value(FIX_IDS),
            Date=self.choice(DATES),
            URL=self.choice(TEXTS),
            Supercedence=self.choice([superseded_ids, None]),
            FixedBuild=self.choice(BUILD_NUMBERS),
            RestartRequired=self.value(["Yes", "yes", "No"]),
            AffectedFiles=self.some(
                lambda: {
                    "FileName": self.choice(["a.bin", " A.BIN", "É.bin", " ", None])
                },
                2,
            ),
        )

    def score(self):
        scores = {
            "BaseScore": self.choice(CVSS_SCORES),
            "TemporalScore": self.choice(CVSS_SCORES),
        }
        return {"ProductID": self.ids(), **scores, "Vector": self.choice(CVSS_VECTORS)}

    def revision(self):
        return {
            "Number": self.choice(REVISION_NUMBERS),
            "Date": self.choice(DATES),
            "Description": self.value(TEXTS),
        }

    def entry(self):
        return {
            "CVE": self.choice(CVES),
            "Title": self.value(TEXTS),
            "CWE": self.choice(
                [
                    None,
                    {
                        "ID": self.choice(["CWE-1", "CWE-2", "", None]),
                        "Value": self.choice(TEXTS),
                    },
                ]
            ),
            "Acknowledgments": self.some(
                lambda: {
                    "Name": self.choice(["Éo", " éo", "Ul", "Anonymous", "", None])
                },
                2,
            ),
            "RevisionHistory": self.some(self.revision, 2),
            "Notes": self.some(
                lambda: {
                    "Title": "Note",
                    "Type": self.choice(TYPE_CODES),
                    "Value": self.choice(TEXTS),
                },
                2,
            ),
            "ProductStatuses": self.some(self.typed, 2),
            "CVSSScoreSets": self.some(self.score, 4),
            "Threats": self.some(
                lambda: self.typed(Description=self.value(THREAT_TEXTS)), 5
            ),
            "Remediations": self.some(self.remediation, 5),
        }

    def tree(self):
        def make_family():
            products = self.some(
                lambda: {
                    "ProductID": self.choice(PRODUCT_IDS),
                    "Value": self.choice(TEXTS[:3] + TEXTS[-2:]),
                },
                6,
            )
            return {"Name": self.choice(PRODUCT_FAMILIES), "Items": products}

        return (
            None
            if self.random() < 0.05
            else {"Branch": self.some(lambda: {"Items": self.some(make_family, 3)}, 3)}
        )

    def instant(self):
        """Return a random timestamp on a coarse grid so that ties and exact gaps occur. A few are offset by years."""
        return at(6 * self.randint(-8, 12) * self.choice([1, 1, 1, 14, 14, 700]))

    def address(self):
        return {
            "feed_id": self.choice([1, 1, 2, 3, -4]),
            "doc_key": self.choice(MONTHS),
        }

    def body(self):
        if self.random() < 0.25:
            return self.choice(MALFORMED_BODIES)
        entries = self.some(
            lambda: self.entry()
            | {"Extra": self.choice([1, 2.5, True, {"Deep": {"X": []}}, {}])},
            5,
        )
        document = {
            "Vulnerability": entries,
            "vulnerability": 1,
            "ProductTree": self.tree(),
        }
        return json.dumps(
            document, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the five input tables. Only the key and nullability constraints are guaranteed to hold."""
    generator = _MessyDataGenerator(seed)
    recurring_entries = [generator.entry() for _ in range(8)]
    bulletins = [
        {
            "doc_id": doc_id,
            **generator.address(),
            "fetched_at": generator.instant(),
            "producttree": generator.tree(),
            "vulnerability": generator.some(
                lambda: generator.choice(
                    [generator.entry(), generator.choice(recurring_entries)]
                ),
                9,
            ),
        }
        for doc_id in range(-5, 120)
    ]
    responses = [
        {
            "fetch_id": fetch_id,
            **generator.address(),
            "fetched_at": generator.instant(),
            "http_status": generator.choice([200] * 6 + [304, 399, 400, 503, None]),
            "body": generator.body(),
        }
        for fetch_id in range(120)
    ]
    updates = [
        {
            "update_id": update_id,
            **generator.address(),
            "cve": generator.choice(CVES[-9:]),
            "change_type": generator.choice(["upsert"] * 4 + ["withdraw", "Withdraw"]),
            "published_at": generator.choice([generator.instant()] * 9 + [None]),
            "received_at": generator.instant(),
            "entry": generator.choice([generator.entry()] * 7 + [None]),
        }
        for update_id in range(300)
    ]
    requests = [
        {
            "request_id": request_id,
            "feed_id": generator.choice([1, 1, 2, 3, 77]),
            "as_of": generator.choice([generator.instant()] * 9 + [None]),
            "family": generator.choice(PRODUCT_FAMILIES),
        }
        for request_id in range(150)
    ]
    codes = [
        ("ProductStatuses", 3, "affected"),
        ("ProductStatuses", 4, "not affected"),
        ("Threats", 0, "impact"),
    ]
    codes += [("ProductStatuses", 0, "unknown"), ("Remediations", 2, "fix")]
    return {
        "bulletins": bulletins,
        "bulletin_responses": responses + generator.sample(responses, 20),
        "vuln_updates": updates + generator.sample(updates, 40),
        "report_requests": requests,
        "type_codes": [
            dict(zip(("list_name", "code", "label"), code)) for code in codes
        ],
    }
