"""Column names and schemas of the input tables and of the published listing tables.

Listing columns keep their Spanish names because retailers and analysts use them in shared CSV files.
"""

LIST_PRICE = "precio_lista_crc"
OFFER_PRICE = "precio_oferta_crc"
FINAL_PRICE = "precio_final_crc"
UNIT_PRICE = "precio_equivalente_750ml_crc"
VOLUME = "presentacion_ml"
SEGMENT = "segmento_precio"

# The ten columns of a raw listing, in file order.
RAW_COLUMNS = (
    "fecha_extraccion",
    "retailer",
    "categoria",
    "producto",
    LIST_PRICE,
    OFFER_PRICE,
    "descuento_pct",
    VOLUME,
    "url_fuente",
    "tipo_extraccion",
)
# Raw columns required to clean listings.
REQUIRED_RAW_COLUMNS = (
    "categoria",
    LIST_PRICE,
    OFFER_PRICE,
    VOLUME,
    "producto",
    "retailer",
)
# Columns appended during cleaning, in file order.
DERIVED_COLUMNS = (
    FINAL_PRICE,
    "producto_normalizado",
    "retailer_normalizado",
    UNIT_PRICE,
    SEGMENT,
)
CLEAN_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

INPUT_SCHEMAS = {
    "retailer_catalog": """
        catalog_pos bigint, retailer string, base_url string, has_enabled boolean,
        enabled boolean, categories array<struct<name: string, url: string>>""",
    "page_captures": """
        capture_id bigint, url string, captured_on date, fetched_at timestamp, status int,
        html string, rendered_text string""",
    "raw_listings": """
        row_seq bigint, fecha_extraccion string, retailer string, categoria string,
        producto string, precio_lista_crc string, precio_oferta_crc string, descuento_pct string,
        presentacion_ml string, url_fuente string, tipo_extraccion string, loaded_at timestamp""",
    "listing_files": "file_id bigint, file_path string, received_at timestamp, csv_text string",
    "indicator_catalog": "codigo_indicador bigint, indicador string",
    "indicator_responses": """
        response_id bigint, codigo_indicador bigint, fetched_at timestamp, status int,
        xml_body string""",
    "match_labels": "pair_id bigint, producto_a string, producto_b string, same_product boolean",
}
