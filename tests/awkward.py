"""Small landing tables with ties, nulls, duplicates, boundary timestamps and malformed text.

All data is synthetic, and the corrupted pages and files are intentional. Values are sampled
from short lists with a fixed seed, so that every kind of collision occurs many times.
"""

import datetime as dt
import math
import random

from tests.support import at, day

SITE = "https://estimates.example"
TICKERS = [
    "AAA",
    "aaa",
    " AAA",
    "BRK-B",
    "NA",
    "NULL",
    "004250",
    "1E5",
    "É",
    "😀",
    "ﬁ",
    'Q,"R',
    "L\nF",
    "",
    "a`b.c",
]
TICKERS += [f"T{i}" for i in range(12)]
SECTORS = ["quarries", "café-&-co", "tidal-power", "odd/sector=%1", "unknown", ""]
QUARTER_LABELS = ["FQ1 ‘24"] * 6 + ["FQ4 ‘23", "FQ2 ‘24", "FQ1 ‘00"]
BAD_QUARTER_LABELS = [
    None,
    "",
    "FQ1",
    "FQ5 ‘24",
    "FQ1 '24",
    "fq1 ‘24",
    "FQ1 ‘24\n",
    "FQ1 ‘٢٤",
]
NUMERIC_TOKENS = ["1.5", "1.50", "-0.25", "0", "-0", "1,234.5", ".75", "12.", "+2e1"]
BAD_NUMERIC_TOKENS = [
    "-",
    "",
    "n/a",
    "(0.12)",
    "inf",
    "NaN",
    "1.5d",
    "1e999",
    "0x1F",
    "٣",
    "1\t",
    ",",
    ".",
]
SOURCES = [
    "Actual",
    "Crowd",
    "Wall_St.",
    "Estimates",
    "G_low",
    "G_high",
    "C_low",
    "C_high",
    "C_mean",
]


def build_metric_url(tic, label, quarters_back, metric):
    quarter_index = (2000 + int(label[5:7])) * 4 + int(label[2]) - 1 - quarters_back
    return f"{SITE}/{tic}/fq{quarter_index % 4 + 1}-{quarter_index // 4}?metric_name={metric}&chart=table"


def table_text(header, *body):
    return "\n".join([header, "You -", *body, "YoY Growth 5%"])


def listing_row(
    tic, reports="May 7\n<small>BMO</small>", label="FQ1 &lsquo;24", kind="opened"
):
    cells = {"symbol": tic, "reports": reports, "quarter": label}
    cells_html = "".join(
        f'<div class="td {name}">{text}</div>'
        for name, text in cells.items()
        if text is not None
    )
    return f"<a class='linked-row {kind}'>{cells_html}</a>"


def build_listing_page(*rows, season="Spring 2024"):
    return (
        '<div class="season-banner"><strong>Contest 1999</strong></div>'
        f'<div class="picker season">Season: <strong>{season}</strong></div>'
        f'<div class="linked-table wide"><div class="th">Symbol</div>{"".join(rows)}</div>'
        f'<div class="trending">{listing_row("ASIDE")}</div>'
    )


def build_release_page(*rows):
    body = "".join(
        "<tr>" + "".join(f"<td> {cell}\n</td>" for cell in row) + "</tr>"
        for row in rows
    )
    return (
        '<div class="release-header-information-breadcrumb">\n<a>Quarries</a> &raquo;&nbsp; Salt</div>'
        '<table class="rel-chart-tbl-key"><tr><td>key</td></tr></table>'
        f'<table class="striped rel-chart-tbl">{body}</table>'
    )


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.label_of = {tic: self.pick(QUARTER_LABELS) for tic in TICKERS}

    def mostly(self, common_values, rare_values, rare_probability=0.15):
        return self.pick(
            rare_values if self.random.random() < rare_probability else common_values
        )

    def moment(self, dates=("2024-05-02", "2024-05-03", "2024-05-04")):
        offsets = [
            0,
            0,
            -0.001,
            0.001,
            1,
            20,
            40,
            59.999,
            60,
            60.001,
            -600,
            600,
            599.999,
            900,
            900.001,
            57600,
        ]
        return at(self.pick(dates)) + dt.timedelta(seconds=self.pick(offsets))

    def delivered(self, rows, first_id=2**32):
        """Shuffle rows, assign sequential IDs, and duplicate 10% to simulate redelivery."""
        self.random.shuffle(rows)
        rows_with_ids = [(first_id + i, *row) for i, row in enumerate(rows)]
        return rows_with_ids + self.random.sample(
            rows_with_ids, len(rows_with_ids) // 10
        )

    def ticker_snapshots(self):
        rows = [(day("2024-04-25"), None, None, None, "quarries", None)]
        dates = [
            "2024-03-28",
            "2024-03-29",
            "2024-04-01",
            "2024-04-30",
            "2024-05-02",
            "2024-05-06",
            "2024-05-08",
        ]
        for tic in TICKERS:
            defaults = (
                self.pick([day("2024-05-03"), day("2024-05-06"), day("2024-05-09")]),
                self.pick(SECTORS),
            )
            for date in dates:
                for _ in range(self.mostly([1], [0, 2, 3], 0.3)):
                    rows.append(
                        (
                            day(date),
                            self.mostly([tic], [None], 0.03),
                            self.mostly(
                                [self.label_of[tic]],
                                BAD_QUARTER_LABELS + QUARTER_LABELS[-3:],
                            ),
                            self.mostly([defaults[0]], [None, day("2024-05-07")]),
                            self.mostly([defaults[1]], SECTORS, 0.1),
                            self.mostly(
                                ["AMC"], ["BMO", None, "amc", " ", "a\r\nb"], 0.2
                            ),
                        )
                    )
        self.random.shuffle(rows)
        return [(i - 5, *row) for i, row in enumerate(rows)]

    def table_rows(self, fault=0.04):
        quarters = self.random.choices(
            ["FQ2 '23", "FQ3 '23", "FQ4 '23", "FQ1 '24"], k=self.pick([1, 2, 3])
        )
        sources = [
            "Crowd",
            "Wall St.",
            "Whisper",
            "Actual",
            "Mean",
            "High",
            "Low",
            "Mean",
            "mean",
            "",
            "😀x",
        ]
        body = [
            [
                self.pick(sources),
                *(
                    self.mostly(NUMERIC_TOKENS, BAD_NUMERIC_TOKENS, 0.3)
                    for _ in quarters
                ),
            ]
            for _ in range(self.pick([1, 3, 7]))
        ]
        if len(body) > 1:
            body[-1] = body[-1][: self.pick([1, 2, 9])]
        header = [
            self.mostly(["EPS", "Revenue", "Revenue (mil)"], ["Sales", "eps"], 0.1),
            *quarters,
        ]
        malformed_tables = [
            (header[:1], body),
            ([*header, "FQ4"], body),
            (header, []),
            (header, [*body, ["Crowd", *"12345"]]),
            ([*header, "FQ2 '24"], body),
        ]
        header, body = self.mostly([(header, body)], malformed_tables, fault)
        return [header, ["You", "-"], *body, ["YoY Growth", "5%"]]

    def metric_pages(self):
        rows = [
            (self.moment(), "AAA", f"{SITE}/other", 200, text, "")
            for text in ("", "\n", "EPS FQ1 '24")
        ]
        for tic in TICKERS[:-2]:
            for _ in range(14):
                url = build_metric_url(
                    tic,
                    self.label_of[tic],
                    self.pick([6, 18, 66]),
                    self.pick(["eps", "revenue"]),
                )
                line_end = self.mostly(["\n"], ["\r\n"])
                text = line_end.join(map(" ".join, self.table_rows())) + self.pick(
                    ["", line_end]
                )
                breadcrumbs = [
                    "Quarries » Salt",
                    "\u00a0CAFÉ & Co\t» A » B",
                    "Tidal Power",
                    "»",
                    "",
                    None,
                ]
                rows.append(
                    (
                        self.moment(),
                        self.mostly([tic], TICKERS, 0.05),
                        url,
                        self.mostly([200, 200, 399], [404, 404, 400, 503, None], 0.5),
                        self.mostly([text], [None], 0.1),
                        self.pick(breadcrumbs),
                    )
                )
        return self.delivered(rows)

    def release_pages(self):
        rows = []
        for tic in [*TICKERS, "UNLISTED"] * 4:
            page = build_release_page(*self.table_rows(fault=0.15))
            edge_cases = [
                None,
                "",
                page.replace("breadcrumb", "x"),
                f"<!--{page}-->",
                page.replace("</td>", ""),
            ]
            status = self.mostly([200], [404, None], 0.1)
            rows.append(
                (
                    self.moment(["2024-05-08", "2024-05-09"]),
                    tic,
                    SITE,
                    status,
                    self.mostly([page], edge_cases),
                )
            )
        return self.delivered(rows)

    def listing(self, fault):
        reports = ["May 7\nBMO", "Jun 07<small>AMC</small>", "Feb 29\nTBA"]
        rows = [
            listing_row(
                self.pick(TICKERS),
                self.pick(reports),
                kind=self.mostly(["opened", "closed"], ["hidden"]),
            )
            for _ in range(self.pick([0, 3, 12]))
        ]
        rows += [
            f"<!-- {listing_row('COMMENT')} -->",
            f'<script>"{listing_row("SCRIPT")}"</script>',
        ]
        malformed_pages = [
            build_listing_page(*rows, season="Spring"),
            build_listing_page(*rows).replace("linked-table", "table"),
            build_listing_page(*rows, listing_row(None)),
            build_listing_page(*rows, listing_row("NEW", "Feb 30AMC")),
            build_listing_page(*rows, listing_row("NEW", "AM", kind="closed")),
            build_listing_page(*rows, listing_row("NEW", label=None)),
        ]
        valid_page_with_duplicate = build_listing_page(
            *rows, listing_row("AAA"), listing_row("AAA", None, None)
        )
        return self.mostly(
            [build_listing_page(*rows), valid_page_with_duplicate],
            malformed_pages,
            fault,
        )

    def sector_pages(self):
        rows = [
            (
                at("2024-05-12"),
                f"{SITE}/sectors/unnamed?per=999&page=1",
                200,
                self.listing(0),
            )
        ]
        url_prefixes = [f"{SITE}/sectors/{slug}?per=999&page=" for slug in SECTORS[:3]]
        url_prefixes += [
            f"{SITE}/sectors/quarries/industries/{slug}?per=300&page="
            for slug in ("salt", "slate-and-co-dot")
        ]
        for date, fault_rate in {
            "2024-05-07": 0,
            "2024-05-08": 0,
            "2024-05-09": 0.6,
        }.items():
            for url in [
                prefix + page
                for prefix in url_prefixes
                for page in ("2", "02", "10", "9" * 25, "x")
            ]:
                noon = at(f"{date} 12:00")
                rows += [
                    (self.pick([noon, at(date)]), url, 200, self.listing(fault_rate))
                    for _ in range(2)
                ]
                rows.append(
                    (
                        noon + dt.timedelta(hours=1),
                        url,
                        self.pick([503, None]),
                        "<p>busy",
                    )
                )
        rows += [
            (at("2024-05-11"), prefix + "1", 200, self.listing(0))
            for prefix in url_prefixes
        ]
        rows += [
            (at("2024-05-11"), prefix + "2", 200, None) for prefix in url_prefixes[2:4]
        ]
        return self.delivered(rows)

    def sector_lists(self):
        return [
            ("sectors.txt", "Quarries\r\nCAFÉ & Co\u00a0\nTidal Power\nQuarries"),
            (
                "subsectors.txt",
                "Lost\nQuarries »\nOld\nQuarries » \nSalt\nSlate, & Co.\nSalt\nIdle »\n",
            ),
            ("odd.txt", "»\n\n  A  &  B\nOdd»Mark\nA » B\r\r\n\n"),
            ("blank.txt", "\n"),
            ("empty.txt", ""),
        ]

    def load_log(self):
        messages = [
            None,
            "",
            " \u00a0",
            "Row 12,  has 3\ncells",
            "row 7, HAS 44\rx",
            '"quoted"',
            "СБОЙ ٣",
            "a\0\\",
        ]
        dates = ["2024-04-26", "2024-04-27", "2024-05-02", "2024-05-03", "2024-05-04"]
        rows = [
            (
                at("2024-03-10 02:30:00.123999"),
                "a,b",
                "AAA",
                "tic_load",
                "OK",
                "in the clock change",
            )
        ]
        for tic in [*TICKERS, None, "UNLISTED"]:
            for _ in range(self.pick([0, 3, 12, 80])):
                stage = self.pick(
                    [
                        "tic_load",
                        "initial_load",
                        "initial_report",
                        "current_load",
                        "current_load",
                    ]
                )
                status = self.mostly(["OK", "ERROR", "ERROR"], ["ok", "WARN"], 0.05)
                rows.append(
                    (
                        self.moment(dates),
                        "parse_logger",
                        tic,
                        stage,
                        status,
                        self.pick(messages),
                    )
                )
        rows += [
            (
                self.moment(),
                "parse_logger",
                None,
                "tic_load",
                "ERROR",
                self.pick(messages),
            )
            for _ in range(20)
        ]
        return [row[1:] for row in self.delivered(rows)]

    def estimate_history(self):
        quarters = [
            f"{year}Q{quarter_number}"
            for year in range(2020, 2024)
            for quarter_number in range(1, 5)
        ]
        values = [0.1, 0.2, 0.3, 0.3, 1.5, -0.2, 5000.0]
        edge_case_values = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-7]
        rows, load_ids = [], list(range(1000))
        self.random.shuffle(load_ids)
        for tic in [*TICKERS[2:], "UNLISTED", "aaa", "AAA"]:
            historical_quarters = [
                quarter for quarter in quarters if self.random.random() < 0.85
            ]
            recent_quarters = ["2023Q4", "2024Q1", self.pick(["2024Q5", "x,\ny", ""])]
            for load_quarters in [historical_quarters] + [recent_quarters] * self.pick(
                [1, 9]
            ):
                load_id = load_ids.pop()
                loaded_at = self.moment(["2024-04-22", "2024-05-03"])
                for quarter in load_quarters:
                    for source in self.random.sample(
                        [*SOURCES, self.pick(["C_low ", 'S,"1'])], 9
                    ):
                        fiscal_quarter = self.mostly(
                            [quarter], ["2024Q1", "Q", ""], 0.1
                        )
                        metrics = (
                            self.mostly(values, edge_case_values, 0.25)
                            for _ in range(2)
                        )
                        rows.append(
                            (
                                load_id,
                                loaded_at,
                                tic,
                                quarter,
                                source,
                                fiscal_quarter,
                                *metrics,
                            )
                        )
        return [row[1:] for row in self.delivered(rows)]

    def archive_files(self):
        ticker_lines = [
            'Time,"tic",Qurter,Report,Sector',
            'BMO,NA,FQ1 ‘24,2024-02-29 00:00:00,"odds, ends & ""others"""',
            "AMC,NULL,FQ1 ‘24,2024-02-29,",
            "",
            'AMC,"",FQ1 ‘24,2024-02-29,x',
            "AMC, A ,FQ1 '24,2024-02-29,x",
            "AMC,A,FQ1 ‘24,2023-02-29,x",
            "AMC,A,FQ1 ‘24,2024-2-9,x",
            "AMC,A,FQ1 ‘24,2024-02-09 25:00:00,x",
            ",A,FQ1 ‘24,2024-02-29,x",
            'AMC,"A,FQ1 ‘24,2024-02-29,x',
            'AMC,"A"B,FQ1 ‘24,2024-02-29,x',
            "AMC,A",
            "AMC,A",
            " ",
        ]
        report_lines = [
            "date,logger_nm,tic_name,func_nm,status,description",
            "stray",
            "2024-03-10 02:30:00.000,parse_logger,NA,tic_load,OK,",
            '2024-01-01 00:00:00.001,parse_logger,,tic_load,ERROR,"one, two',
            "",
            "2024-02-30 00:00:00.000,not a record",
            "2024-01-01 24:00:00.000,neither",
            "2024-01-01 00:00:00.002,parse_",
            "2024-01-01 00:00:00.003,cut,A",
            ",then,joined,again",
        ]
        wide_history_lines = [
            ",,X,A,A,A,NA,NA,A,A,A,A,B",
            ",,EPS,qrt,EPS,Revenue,qrt,Revenue,qrt.1,Revenue.1,EPS.1,EPS.2,qrt",
            "calendar_qrt,sources,,,,,,,,,,,",
            "2023Q1,Crowd,9,2023Q1,1,2,2023Q2,inf,,7,8,9,",
            "2023Q1,Actual,9,2023Q1,1,2,,3,2023Q3,,.5,9,2023Q1",
            "2023Q2,Crowd,9,2023Q2,1",
            "",
            ",,,,,,,,,,,,",
        ]
        return list(
            {
                "a/2024-01-09_tickers.csv": "\r\n".join(ticker_lines),
                "a/2024-01-10_tickers.csv": "tic,Sector\nA,x\n",
                "a/2024-02-31_tickers.csv": "tic\nA",
                "a/2024-01-09_tickers_test.csv": "tic\nA",
                "a/2024-01-09__df.csv": "\n\n",
                "a/2024-01-09_.csv": "a\rb",
                "a/2024-01-09-tickers": "tic\nA",
                "a/2024-01-11_tickers.CSV": "tic\nA",
                "2024-01-09_tickers.csv": '"tic\nA',
                "b/2024-01-09_tickers.csv": "",
                "a/report.csv": "\n".join(report_lines) + "\n",
                "report.csv": "\r\n".join(report_lines[2:6]),
                "b/report.csv": "",
                "a/old_report.csv": report_lines[2],
                "a/2024-01-09_history_data.csv": "\n".join(wide_history_lines),
                "b/2024-01-09_history_data.csv": "\n".join(
                    [wide_history_lines[0] + ",C", *wide_history_lines[1:]]
                ),
                "c/2024-01-09_history_data.csv": wide_history_lines[0],
                "d/2024-01-09_history_data.csv": "",
                "a/scraped.txt": "\u00a0one\ttab \r\n\nlone\rreturn\nsame\nsame",
                "a/scraped_more.txt": "more\n\n",
                "b\t%/scraped_more.txt": "only more",
                "c/scraped.txt": "",
                "scraped.txt": "\n",
            }.items()
        )

    def scraped_records(self):
        field_names = [
            "tic",
            "Tic",
            "company",
            "sector",
            "quarter",
            "eps",
            "eps",
            "revenue",
            "note",
            "rating",
            None,
        ]
        texts = [
            None,
            "\u00a0 1,200\u2003",
            "Été été, x1y_z ÉTÉ",
            'a,"b"\r\nc\\',
            "#",
            "\t",
            *TICKERS,
        ]
        texts.append(" ".join(letter * 2 for letter in "abcdefghijklmnopqrstuvwxyz"))

        def generate_field():
            return self.mostly(
                [
                    {
                        "name": self.pick(field_names),
                        "value": self.pick(texts + NUMERIC_TOKENS + BAD_NUMERIC_TOKENS),
                    }
                ],
                [None],
            )

        records = [
            None,
            [],
            *(
                [generate_field() for _ in range(self.pick([1, 12]))]
                for _ in range(120)
            ),
        ]
        return self.delivered([(fields,) for fields in records])

    def pages(self):
        documents = [
            None,
            "",
            "<TITLE> A &amp; B &amp\n</TITLE><title>second</title>"
            "<DIV CLASS='x ad'>a<div>b</div><!-- c -->d</DIV>e",
            '<div class="Ad">no</div><div class="adverts">no</div>'
            "<div class=itemsList><style>p{}</style>1 < 2</div>",
            '<p><b>open<nav><ul><li><a href="/?a=1&amp;b=2">x<b>y</b></a>'
            '<li><a>z</a><a href="">z</a></ul></nav><nav><a href="/late">late</a></nav>',
            '<script>"<nav><a>no</a></nav>"</script><p title="<div class=\'ad\'>no</div>"><nav></nav>',
        ]
        return [(page_id, SITE, html) for page_id, html in enumerate(documents)]


def generate_edge_case_tables(table_names, seed=7):
    """Return generated rows for each requested landing table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in table_names}
