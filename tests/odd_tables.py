"""Generate a small edge-case dataset. All content, including malformed lines, is synthetic."""

import io
import math
import random
import struct
import zipfile
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallywing.sources.exports import HEADER_LINE
from tests.support import shape_to_rings


def square(west, south, side):
    """Return a square as a closed, clockwise ring."""
    east, north = west + side, south + side
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


SHAPES = {
    # Concave, with a notch at the top.
    "90001": [[(-121, 33), (-121, 35), (-120, 34), (-119, 35), (-119, 33), (-121, 33)]],
    # Shares an edge with 90001 and has a hole.
    "90002": [square(-119, 33, 2), square(-118.5, 33.5, 1)[::-1]],
    # Fills the hole in 90002.
    "90103": [square(-118.5, 33.5, 1)],
    # Multipolygon with two disjoint parts, one of which touches 90002 at a corner.
    "90004": [square(-117, 35, 0.5), square(-116, 33, 0.125)],
    # Nested rings: a polygon whose hole contains another polygon with a hole.
    "00501": [
        square(-123, 37, 2),
        square(-122.75, 37.25, 1.5)[::-1],
        square(-122.5, 37.5, 1),
        square(-122.25, 37.75, 0.25)[::-1],
    ],
    # Contains the origin, where coordinates change sign.
    "00502": [[(-0.5, -0.5), (0, 0.75), (0.5, -0.5), (-0.5, -0.5)]],
    "00777": [square(10, 10, 0.001)],
}
REVISED_ARCHIVES = {
    "west.zip": [
        ("90001", [square(-121, 33, 1.5)]),
        ("90009", None),
        ("00501", SHAPES["00501"]),
    ],
    "east.zip": [("90002", SHAPES["90002"]), ("90001", [square(-118.5, 33.5, 1)])],
    "empty.zip": [],
}

BIRDS = [
    ("Mallard", "Anas platyrhynchos", "species"),
    ("Anna's Hummingbird", "Calypte anna", "species"),
    ("Dusky Reedwren (Coastal)", "Arundo fusca litoralis", "issf"),
    ("Dusky/Pale Reedwren", "Arundo fusca/pallida", "slash"),
    ("Rock Pigeon (Feral)", "Columba livia (Feral)", "form"),
    ("gull sp.", "Larus sp.", "spuh"),
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        "  ",
        "mallard",
        "Mallard ",
        "Dusky  Reedwren",
        "Pale\tReedwren",
        "wren wren",
    ),
    *(
        "Pale\xa0Reedwren",
        "Café Wren",
        "Cafe\u0301 Wren",
        "\U0001f426",
        "\uffee",
        "Long " * 70,
    ),
]
EDGE_CASE_COUNTS = [
    *(
        None,
        "",
        "X",
        "x",
        "X ",
        " 6 ",
        "\t7\n",
        "+4",
        "-3",
        "-3.9",
        "2.7",
        ".5",
        "7.",
        ".",
        "007",
    ),
    *(
        "1e3",
        "1,000",
        "many",
        "2147483647",
        "2147483648",
        "-2147483648",
        "٣",
        "6\xa0",
        "0",
    ),
]
EDGE_CASE_POINTS = [
    *(
        (None, 34.0),
        (-120.0, None),
        (math.nan, 34.0),
        (-120.0, math.nan),
        (math.inf, -math.inf),
    ),
    *(
        (34.0, -120.0),
        (120.0, 34.0),
        (0.0, 0.0),
        (1e300, 0.0),
        (-180.0, 85.0),
        (180.0, -85.0),
    ),
    *((179.99, 10.0), (-179.99, 10.0), (15.0, 90.0), (-100.0, 89.5), (-1e-20, -1e-20)),
    *((-119.0, 34.0), (-119.0, 33.0), (-117.0, 35.0), (-118.5, 34.0), (-120.0, 34.0)),
    *((-120.0, 34.5), (-120.5, 34.5), (-118.0, 35.0), (-122.6, 37.3), (-122.1, 37.9)),
    (-118.0, 36.0),
]
EDGE_CASE_DATES = [
    *(None, date(1975, 1, 1), date(2016, 2, 29), date(2015, 2, 20), date(2015, 2, 21)),
    *(
        date(2015, 5, 22),
        date(2015, 5, 23),
        date(2014, 2, 21),
        date(2018, 1, 1),
        date(2018, 7, 4),
    ),
]
EDGE_CASE_DATE_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "2015-02-30",
        "2015-4-7",
        "03/14/2015",
        "2015-03-04 00:00:00",
    ),
    *(" 2015-03-04", "0000-01-01", "20150304"),
]
EDGE_CASE_LINES = [
    *(
        "",
        " \t",
        HEADER_LINE,
        'then seen well"',
        ",,,,,,,,,,,,",
        "-120,33.5,short",
        "#,33.5,hash",
    ),
    '-120,33.5,open,,species,Mallard,Anas,1,Park,2015-03-04,1,2,"heard first, and',
    '-120,33.5,quoted,,species,"Wren, \\"Winter\\""," Anas ","1,000","",2015-03-04,1,2,"a\\\\"',
    "-120,33.5,surplus,,species,Mallard,Anas,1,Park,2015-03-04,1,2,note,more,more",
    " -1.2e2 ,+33.,spaced,,species,Mallard,Anas,X,Park,2015-03-04,99999999999,2,",
    'n/a,"33,5",unplaced,,species,Mallard,Anas,2,Park,2015-02-30,1,2,',
    "NaN,1d,javaish,,species,Mallard,Anas,2,Park,2015-03-04,1,99999999999999999999,",
    "-120,33.5,long,,species,Mallard,Anas,2,Park,2015-03-04,1,2," + "very " * 5000,
]


def sightings(rng, count):
    """Generate skewed sightings: one name and one point each cover about a third of the rows."""

    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    sites = [
        (round(rng.uniform(-123, -115), 3), round(rng.uniform(33, 39), 3))
        for _ in range(60)
    ]
    rows = []
    for _ in range(count):
        common_name, scientific_name, category = rng.choice(BIRDS + BIRDS[:1] * 3)
        x, y = maybe_edge_case(
            rng.choice(sites + [(-119.5, 34.25)] * 40), EDGE_CASE_POINTS
        )
        day = date(rng.choice([2014, 2015]), 3, 1) + timedelta(
            rng.choice([0, 1, 7, 40, 90, 91])
        )
        row = {
            "global_unique_identifier": f"OBS{rng.randrange(count)}",
            "x": x,
            "y": y,
            "category": maybe_edge_case(
                category, [None, "Species", "species ", "species", "form"]
            ),
            "common_name": maybe_edge_case(common_name, EDGE_CASE_NAMES),
            "scientific_name": maybe_edge_case(
                scientific_name, [None, "", scientific_name.upper()]
            ),
            "observation_count": maybe_edge_case(
                str(rng.randrange(1, 9)), EDGE_CASE_COUNTS
            ),
            "observation_date": maybe_edge_case(day, EDGE_CASE_DATES),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def generate_stored_sightings(rng):
    zipcodes = [None, "99999", "00501", "90001", "90001", "90002", "90009"]
    rows = [row | {"zipcode": rng.choice(zipcodes)} for row in sightings(rng, 900)]
    count_by_zip = {"11111": "many", "22222": "-3", "33333": "0", "4": None}
    return rows + [
        rows[0] | {"zipcode": z, "observation_count": n}
        for z, n in count_by_zip.items()
    ]


def generate_incoming_sightings(rng, count=500):
    rows = []
    for row in sightings(rng, count):
        day = row["observation_date"] or date(2015, 3, 1)
        delay = timedelta(rng.choice([0, 30, 31, 900]))
        edited_at = datetime(day.year, day.month, day.day, 23) + delay
        date_str = (
            rng.choice(EDGE_CASE_DATE_STRINGS)
            if rng.random() < 0.15
            else day.isoformat()
        )
        outing_fields = {
            "observer_id": len(rows) % 4 or None,
            "checklist_id": len(rows) % 101 or None,
        }
        extra_fields = outing_fields | {"locality": "Park", "species_comments": "shy"}
        date_fields = {
            "observation_date": date_str,
            "last_edited_date": rng.choice([edited_at] * 5 + [None]),
        }
        rows.append(row | extra_fields | date_fields)
    return rows


def generate_changes(rng):
    rows = []
    for change_id, row in enumerate(sightings(rng, 300)):
        kind = rng.choice(["upsert", "upsert", "upsert", "delete", "Delete"])
        change = (dict.fromkeys(row) if kind == "delete" else row) | {
            "change_id": change_id,
            "change_kind": kind,
            "global_unique_identifier": f"OBS{rng.choice([7, rng.randrange(800, 1000)])}",
            "last_edited_date": datetime(2019, 4, rng.randrange(1, 5)),
        }
        rows += [change] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def export_lines(rng):
    def to_csv_line(row):
        columns = [field.lower().replace(" ", "_") for field in HEADER_LINE.split(",")]
        values = ("" if row[column] is None else str(row[column]) for column in columns)
        return ",".join(
            f'"{value}"' if "," in value else value.rstrip("\n") for value in values
        )

    lines = [to_csv_line(row) for row in generate_incoming_sightings(rng, 400)]
    valid_line = "-120,33.5,clean,2015-03-04 10:00:00,species,Mallard,Anas,+2,Park,2015-03-04,1,2,"
    files = {
        "plain.csv": lines[:300],
        "a b+c%20[1]=d.csv": lines[300:] + EDGE_CASE_LINES,
        "clean.csv": [
            valid_line,
            valid_line.replace(" 10:00:00", "").replace(",1,2,", ",1,2147483648,"),
        ],
        "only header.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, body in files.items()
        for line_no, text in enumerate([HEADER_LINE, *body], start=1)
    ]


def generate_requests(rng):
    date_ranges = [
        *[("02/21/2015", "05/22/2015"), ("03/01/2014", "03/01/2014")] * 3,
        *(
            ("01/01/0001", "12/31/9999"),
            ("01/01/1990", "01/01/1991"),
            ("05/22/2015", "02/21/2015"),
        ),
        *(
            ("2/1/2015", "05/22/2015"),
            ("02/01/2015", "02/30/2015"),
            (None, "05/22/2015"),
        ),
    ]
    bboxes = [
        *((-120, 34, -118, 36), (-119.5, 34.25, -119.5, 34.25), (-180, -90, 180, 90)),
        *(
            (-1e308, -1e308, 1e308, 1e308),
            (50, 50, 51, 51),
            (-118, 34, -120, 36),
            (0, 0, 0, 0),
        ),
        *(
            (179.9, 9, 180, 11),
            (70, 89, 80, 90),
            (1e299, -1, 1e301, 1),
            (-122.7, 37, -122.5, 38),
        ),
        *((None, 34, -118, 36), (-120, math.nan, -118, 36), (-math.inf, 34, -118, 36)),
    ]
    job_names = (
        ["range-report"] * 9
        + ["time-analysis", "zipcode-ratio"] * 2
        + ["Range-Report", None]
    )
    return [
        {"request_id": request_id, "job_name": rng.choice(job_names)}
        | {
            "species_name": rng.choice(
                [None, "Mallard", "Anna's Hummingbird", "Dodo", ""]
            )
        }
        | dict(zip(("start_date", "end_date"), rng.choice(date_ranges)))
        | {
            name: None if bound is None else float(bound)
            for name, bound in zip(
                ("x_min", "y_min", "x_max", "y_max"), rng.choice(bboxes)
            )
        }
        for request_id in range(300)
    ]


def build_zipped_shapefile(
    areas, compression=zipfile.ZIP_DEFLATED, code_field=b"ZCTA5CE10"
):
    """Build a zipped shapefile from (code, shape) records without using the library's writer."""
    shp = shx = b""
    for record_no, (_, shape) in enumerate(areas, start=1):
        content = struct.pack("<i", 0)
        if shape:
            points = [point for ring in shape for point in ring]
            ring_offsets = [
                sum(map(len, shape[:ring_idx])) for ring_idx in range(len(shape))
            ]
            content = struct.pack(
                f"<i32xii{len(shape)}i", 5, len(shape), len(points), *ring_offsets
            )
            content += b"".join(struct.pack("<dd", *point) for point in points)
        shx += struct.pack(">ii", 50 + len(shp) // 2, len(content) // 2)
        shp += struct.pack(">ii", record_no, len(content) // 2) + content
    fields = [(b"ALAND10", b"N", 9), (code_field, b"C", 7), (b"AWATER10", b"N", 3)]
    dbf = struct.pack("<B3xIHH20x", 3, len(areas), 33 + 32 * len(fields), 20)
    dbf += b"".join(struct.pack("<11sc4xB15x", *field) for field in fields) + b"\r"
    dbf += "".join(f" {int(code):9}{code:7}  0" for code, _ in areas).encode()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        members = {
            "SHP": bytes(100) + shp,
            "shx": bytes(100) + shx,
            "dbf": dbf,
            "cpg": b"UTF-8",
        }
        for extension, content in members.items():
            archive.writestr(f"areas.{extension}", content)
    return buffer.getvalue()


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    tables = {
        "observations": generate_stored_sightings(rng),
        "raw_observations": generate_incoming_sightings(rng),
        "observation_changes": generate_changes(rng),
        "export_lines": export_lines(rng),
        "report_requests": generate_requests(rng),
        "zip_areas": [
            {
                "zcta5ce10": code,
                "aland10": i * 10**6,
                "awater10": 0,
                "rings": shape_to_rings(shape),
            }
            for i, (code, shape) in enumerate(SHAPES.items())
        ],
        "zip_archives": [
            {"archive_name": name, "archive_bytes": build_zipped_shapefile(areas)}
            for name, areas in REVISED_ARCHIVES.items()
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
