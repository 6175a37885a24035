"""A small edge-case dataset with nulls, duplicates, ties, hot keys and malformed documents.

All retailers, wines, pages and responses are synthetic and deliberately corrupted.
"""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from shelfprice.schemas import RAW_COLUMNS
from tests.support.tables import NOON, make_capture, make_catalog_entry, write_tables

RETAILERS = ["Tienda A"] * 6 + [
    " TIENDA\xa0 a",
    "Tienda B",
    "Tienda B",
    "Ñandú",
    "Zeta",
]
RETAILERS += ["NA", "", None]
CATEGORIES = ["Vino tinto"] * 4 + [
    "VINO  TINTO",
    "Vino blanco",
    "Vino rosado",
    "Ofertas",
    "",
    None,
]
PRODUCTS = ["Vino tinto"] * 8 + [
    "Vino Tinto Viña Alba Cumbre Malbec Reserva 750 ml",
    "vino tinto VINA ALBA cumbre reserva malbec 750ml",
    "Vino Tinto Vin\N{COMBINING TILDE}a Alba Cumbre Malbec Reserva 750 ml",
    "Vino Tinto Viña Alba Cumbre Malbec Reserva 375 ml",
    "Vino Tinto Viña Alba Cumbre Malbec Reserva 6 Unidades / 750 mL",
    "Vino Tinto Viña Alba Cumbre Malbec Gran Reserva 750 ml",
    "Vino Tinto Viña Alba Cumbbre Malbec Gran Reserva 750 ml",
    "Vino Blanco Brisa 1,5 L",
    "Vino Blanco Brisa - 750 ML",
    'Vino "Rosado", dulce\r\n🍷\\',
    "Espumoso\N{LINE SEPARATOR}Sol\x1f",
    "Vino " + "largo y lento " * 60,
    "🍷🍷🍷",
    "750 ml",
    " - ",
    " \t",
    "",
    None,
]
PRICES = ["4000", "5000", "5000.0", " 5e3 ", "6250", "10000", "15000.01", "90000"] * 4
PRICES += ["+.5", "4.120", "₡4.120", "1,234,56", "5d", "1_000", "NaN", "inf", "1e999"]
PRICES += ["0", "-7", None]
OFFERS = [None] * 10 + ["3000", "3000", "4000", "4500", "0", "99000", "N/D", ""]
VOLUMES = ["750"] * 14 + [
    "750.0",
    "375",
    "1500",
    "4500",
    "187",
    "1.5",
    "0",
    "-750",
    "x",
    None,
]
INVALID_DATES = [
    "2026-02-30",
    "21/05/2026",
    "2026-1-5",
    "2026-01-05 10:00",
    "2026-01-05\n",
    "",
    None,
]


def _make_script_tag(
    document: object, attributes: str = 'type="application/ld+json"'
) -> str:
    body = document if isinstance(document, str) else json.dumps(document)
    return f"<script {attributes}>{body}</script>"


def _make_product(name: object, price: object, **extra_fields) -> dict:
    return {"name": name, "offers": {"price": price}, **extra_fields}


def _make_nested_product(depth: int) -> dict:
    return (
        {"item": [_make_nested_product(depth - 1)]}
        if depth
        else _make_product("Vino Hondo", 900)
    )


PAGES = [
    "<p>Vino Uno 750 ml</p><b>₡2.330</b><p>Vino Dos</p><b>₡ 12.280</b><p>VINO DOS</p> ₡12.280",
    "<p>Vino Uno 750 ml</p><i>₡2.330</i><p>Vino Dos</p><i>₡ 12.280</i><p>VINO DOS</p> ₡12.280",
    "<p>Vino Uno₡2.330</p><p>Vino Dos₡4.100  vino tres CRC5,100 Vinos₡900</p>",
    "<p>Vino Uno₡2.330</p><p>Vino " + "🍷" * 150 + "₡4.100₡7.000</p><p>divino₡300</p>",
    "<p>Vino Uno CRC 2.330</p><p>Vino Dos crc 4.100</p><p>Vino Tres \\u20a1 1,234,56</p>",
    "<!DOCTYPE html><TITLE>Vinos</TITLE><a title=\"a > Vino ₡1.000\" x='>'>1 < 2</a>",
    "<SCRIPT>t='Vino Tres ₡999'</SCRIPT ><!-- Vino ₡999 --><p>Vino A &amp; B</p>&#8353;3.000",
    "<p>&nbsp;Vino &amp;amp; Pe&ntilde;a &nada; &#x1F377;&nbsp;</p><p>&#x20a1;&nbsp;7\xa0500</p>",
    "<template><template>Vino Oculto ₡1.000</template> Vino Oculto ₡2.000</template><p>Fin</p>",
    "<p>Vino Cortado ₡3.000</p><style>a{content:'Vino ₡1.000'}",
    '<p>Vino Cortado ₡3.000</p><a href="sin fin> Vino Perdido ₡4.000',
    _make_script_tag(
        {
            "name": "Raíz",
            "offers": [],
            "@graph": [_make_product(" Vino  Uno 1 L - ", 2330)],
        }
    ),
    _make_script_tag(_make_product("Vino Uno 750 ml", "2.330"))
    + "<p>Vino Uno 750 ml ₡2.330</p>",
    _make_script_tag(_make_product("Vino Dos", 4000))
    + "<p>Vino Dos ₡4.100</p><p>Vino Seis ₡6.000</p>",
    _make_script_tag(
        [
            _make_product("Cero", "0"),
            _make_product("Falso", True),
            _make_product(7, 700),
            _make_product("", 1),
            _make_product("-", 5),
        ]
    ),
    _make_script_tag(
        [
            _make_product("Exacto", 1234.567),
            _make_product("Grande", 1e22),
            _make_product("Menos", -500.5),
        ]
    ),
    _make_script_tag(
        {
            "@type": ["Thing", "Product"],
            "isRelatedTo": _make_product("Dentro", "Consultar"),
        }
    ),
    _make_script_tag(
        {
            "name": "Lista",
            "offers": [[{"price": 0}], {"offers": [{"price": 1}]}, {"highPrice": 9}],
        }
    ),
    _make_script_tag({"description": json.dumps(_make_product("Citado", 700))})
    + _make_script_tag(_make_nested_product(40)),
    _make_script_tag('{"name": "Antes", "offers": {"price": 1}, "name": "Después"}'),
    "".join(map(_make_script_tag, ["{'a': 1}", "", "[1,]", "NaN", "1 2", " 3 "])),
    _make_script_tag(_make_product("Comillas", 1), "ID=a TYPE='application/ld+json'")
    + _make_script_tag(_make_product("Sin comillas", 2), "type=application/ld+json")
    + _make_script_tag(_make_product("Otro tipo", 3), 'data-type="application/ld+json"')
    + _make_script_tag(_make_product("Mayúsculas", 4), 'type="Application/LD+JSON"'),
    f"<!-- {_make_script_tag(_make_product('Comentado', 1))} -->{_make_script_tag(_make_product('Abierto', 2))[:-9]}",
    "",
    None,
]
RENDERED_TEXTS = [
    "Vino Uno 6 Unidades / 750 mL\n\n\n\n₡29.995",
    "Vino Lejos\n\n\n\n\n₡5.000",
    "Vino tinto\r\nVino Dos\rCRC 5,795.00\x1cvino tres\x85₡100\N{LINE SEPARATOR}Vinos\x0b₡\xa01 ₡2",
    "Vino Uno ₡5.000\ncrc 5\nCRC ,\n₡1,2,3\nVino Uno ₡5.000\n₡7",
    "",
    None,
]
URLS = [
    "https://a.example/tinto",
    "https://a.example/blanco#top",
    "HTTPS://A.EXAMPLE?x=1",
    "https://b.ClubMayor.example/vinos",
    "https://off.example/vinos",
    "sin-esquema",
]

FIRST_FETCH = datetime(2025, 12, 29, 12, tzinfo=UTC)
MALFORMED_XML = [
    None,
    "",
    "<serie><dato>",
    "Servicio no disponible",
    "<serie/>",
    "<a/><b/>",
]
COMPLEX_XML = """<?xml version="1.0" encoding="iso-8859-1"?>
<s:serie xmlns:s="urn:s" xmlns="urn:d" origen="x">texto<!-- nota -->
  <s:dato s:fecha="2026-01-02T00:00:00-06:00" valor="1">
    <valor>2</valor><valor> 501.5 </valor>
  </s:dato>
  <vacio/>
  <otro><fecha>2026-02-30</fecha><Valor>3</Valor><nota>año &amp; d&#237;a<b>x</b>fin</nota></otro>
  <dato fecha="2026-01-03" estado=" "><valor><![CDATA[-4]]></valor><unidad/></dato>
  <dato fecha="2024-12-31" valor="1"/><dato fecha="2026-05-28" valor="1"/>
</s:serie>"""


def _generate_raw_listings(rng: Random) -> list[dict]:
    days = [
        date(2025, 12, 26) + timedelta(offset)
        for offset in (0, 3, 4, 10, 17, 24, 38, 45, 100)
    ]
    rows = []
    for row_seq in rng.sample(range(-50, 5000), 1500):
        day = rng.choice(days)
        delay = timedelta(
            days=rng.choice([0, 0, 0, 7, 8, 20]), hours=rng.choice([0, 12, 23])
        )
        rows.append(
            {
                "row_seq": row_seq,
                "fecha_extraccion": rng.choice([day.isoformat()] * 60 + INVALID_DATES),
                "retailer": rng.choice(RETAILERS),
                "categoria": rng.choice(CATEGORIES),
                "producto": rng.choice(PRODUCTS),
                "precio_lista_crc": rng.choice(PRICES),
                "precio_oferta_crc": rng.choice(OFFERS),
                "descuento_pct": rng.choice(["0", "25", "39", "40", "x", None]),
                "presentacion_ml": rng.choice(VOLUMES),
                "url_fuente": rng.choice(URLS),
                "loaded_at": datetime(day.year, day.month, day.day, tzinfo=UTC) + delay,
            }
        )
    return rows


def _catalog() -> list[dict]:
    return [
        make_catalog_entry(
            40,
            "Tienda A",
            ("Vino tinto", URLS[0]),
            ("Vino blanco", URLS[1]),
            (None, URLS[2]),
        ),
        make_catalog_entry(
            -3, "Tienda B", ("Otra vez", URLS[0]), ("Club", URLS[3]), ("Nula", None)
        ),
        make_catalog_entry(
            7, "Tienda A", ("Vino tinto", URLS[0]), ("Nunca", "https://never.example")
        ),
        make_catalog_entry(
            8, "Apagada", ("Vinos", URLS[4]), has_enabled=True, enabled=False
        ),
        make_catalog_entry(
            9,
            "Dudosa",
            ("Vinos", "https://null.example"),
            has_enabled=True,
            enabled=None,
        ),
        make_catalog_entry(
            10, "Sin páginas", categories=None, has_enabled=True, enabled=True
        ),
        make_catalog_entry(11, "Ñandú", categories=[None], enabled=False),
    ]


def _captures(rng: Random) -> list[dict]:
    rows, fetched_at = [], NOON
    for index, capture_id in enumerate(rng.sample(range(1000), 160)):
        fetched_at += timedelta(seconds=rng.choice([0, 1.5, 2, 60, 1799, 1800, 20_000]))
        rows.append(
            make_capture(
                capture_id,
                rng.choice(URLS + URLS[:1] * 3),
                PAGES[index // 2 % len(PAGES)],
                rendered_text=RENDERED_TEXTS[index // 4 % len(RENDERED_TEXTS)],
                status=rng.choice([200] * 5 + [399, 400, 503, None]),
                fetched_at=fetched_at,
                captured_on=fetched_at.date() - timedelta(rng.choice([0, 0, 0, 1])),
            )
        )
    rows.append(make_capture(1000, URLS[0], status=500, captured_on=date(2026, 6, 30)))
    return rows + rng.choices(rows, k=20) + rows[:1] * 60


def _generate_listing_files(rng: Random, raw_listings: list[dict]) -> list[dict]:
    def generate_csv(columns: list[str], line_terminator: str) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_terminator)
        writer.writerow(columns)
        for row in rng.sample(raw_listings, 40):
            price = rng.choice([row["precio_lista_crc"], "7000"])
            corrected = row | {"precio_lista_crc": price}
            if rng.random() < 0.2:
                corrected["fecha_extraccion"] = "2026-05-20"
            writer.writerow([corrected.get(column) for column in columns])
        return buffer.getvalue()

    columns = list(RAW_COLUMNS)
    standard_csv = generate_csv(columns, "\n")
    csv_texts = [
        standard_csv,
        standard_csv,
        "\N{ZERO WIDTH NO-BREAK SPACE}" + generate_csv(columns[::-1], "\r\n"),
        "\n\r\n"
        + generate_csv(["extra", *columns[:8], "producto"], "\n")
        + '\ncorto,"NA", N/A\n \n""',
        generate_csv(columns, "\r\n") + "a,b,c,d,e,f,g,h,i,j,k\r\n,,,,,,,,,,",
        generate_csv(
            [column for column in columns if column not in ("retailer", "categoria")],
            "\n",
        ),
        generate_csv([column.upper() for column in columns], "\n"),
        ",".join(f'"{column}"' for column in columns),
        "\N{ZERO WIDTH NO-BREAK SPACE}\n",
        "",
        None,
        None,
    ]
    return [
        {
            "file_id": 100 - 7 * index,
            "file_path": f"envios/{index % 4}.csv",
            "received_at": NOON + timedelta(days=index % 3),
            "csv_text": csv_text,
        }
        for index, csv_text in enumerate(csv_texts)
    ]


def _generate_responses(rng: Random) -> list[dict]:
    def generate_series_xml(code: int) -> str:
        start = date(2025, 10, 20) + timedelta(rng.randrange(150))
        days = [start + timedelta(rng.randrange(30)) for _ in range(12)]
        values = ["500", "505.5", "510", "498.25", "520", "0", "-1", "N/D", ""]
        rows = (
            f'<dato fecha="{day.replace(day=1) if code > 9000 else day}">'
            f"<valor>{rng.choice(values)}</valor></dato>"
            for day in days
        )
        return f"<serie>{''.join(rows)}</serie>"

    rows = []
    for index, response_id in enumerate(rng.sample(range(-20, 500), 70)):
        code = rng.choice([317, 318, 318, 318, 9001, 9002, 5])
        edge_cases = [*MALFORMED_XML, COMPLEX_XML, COMPLEX_XML]
        rows.append(
            {
                "response_id": response_id,
                "codigo_indicador": code,
                "fetched_at": FIRST_FETCH + timedelta(weeks=rng.randrange(9)),
                "status": (
                    200
                    if index < len(edge_cases)
                    else rng.choice([200] * 8 + [500, None])
                ),
                "xml_body": (
                    edge_cases[index]
                    if index < len(edge_cases)
                    else generate_series_xml(code)
                ),
            }
        )
    return rows + rng.choices(rows, k=10)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    raw_listings = _generate_raw_listings(rng)
    product_names = [name for name in PRODUCTS if name is not None]
    return write_tables(
        output_dir,
        raw_listings=raw_listings,
        retailer_catalog=_catalog(),
        page_captures=_captures(rng),
        listing_files=_generate_listing_files(rng, raw_listings),
        indicator_catalog=[
            {"codigo_indicador": code, "indicador": f"Serie {code}"}
            for code in (317, 318, 9001, 9002, 77)
        ],
        indicator_responses=_generate_responses(rng),
        match_labels=[
            {
                "pair_id": pair_id,
                "producto_a": rng.choice(product_names),
                "producto_b": rng.choice(product_names),
                "same_product": rng.choice([True, False, None]),
            }
            for pair_id in range(60)
        ],
    )
