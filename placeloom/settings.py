"""Business constants: brands, field matching rules and Belgian geographic reference data."""

# Brand codes. A brand's input files are named <code>-*.json.
BRANDS = ("clp", "okay", "spar", "dats", "cogo")

# Known keys of an input record. Any other keys are passed through.
ADDRESS_KEY = "address"
COORDINATES_KEY = "geoCoordinates"
SERVICES_KEY = "handoverServices"
PARTNERS_KEY = "sellingPartners"
CLOSURES_KEY = "temporaryClosures"
OPENING_HOURS_KEY = "placeSearchOpeningHours"

# A nested field matches a role if its name contains one of the role's keywords (case-insensitive).
ROLE_WORDS = {
    "latitude": ("lat",),
    "longitude": ("lon", "lng"),
    "postal": ("postal", "zip", "postcode"),
    "house": ("house", "number"),
    "street": ("street", "road", "avenue", "lane"),
}

# All address fields matching these roles are masked. Other roles use only their first match.
MASKED_ROLES = ("house", "street")

# Inclusive Belgian postal code ranges and their provinces.
PROVINCE_RANGES = (
    (1000, 1299, "Brussel"),
    (1300, 1499, "Waals-Brabant"),
    (1500, 1999, "Vlaams-Brabant"),
    (2000, 2999, "Antwerpen"),
    (3000, 3499, "Vlaams-Brabant"),
    (3500, 3999, "Limburg"),
    (4000, 4999, "Luik"),
    (5000, 5999, "Namen"),
    (6000, 6599, "Henegouwen"),
    (6600, 6999, "Luxemburg"),
    (7000, 7999, "Henegouwen"),
    (8000, 8999, "West-Vlaanderen"),
    (9000, 9999, "Oost-Vlaanderen"),
)

# Report labels for places without a province and for total rows.
UNKNOWN_PROVINCE = "Unknown"
TOTAL_LABEL = "ALL"

# Placeholder that replaces sensitive values.
MASK = "***"

# Names of the two output datasets and their brand partition column.
PUBLIC_DATASET = "processed_data.parquet"
SENSITIVE_DATASET = "gdpr_sensitive_data.parquet"
BRAND_PARTITION = "brand_data"

# Run number column and run subpartition column for incrementally appended datasets.
RUN_NO = "run_no"
RUN_PARTITION = "run_data"

# ID bucket subpartition column for datasets with row-level updates.
ID_PARTITION = "id_data"

# Masked columns omitted from the sensitive dataset, which already holds their unmasked values.
REDUNDANT_MASKS = ("streetName", "houseNumber")

# Inclusive bounding box of the service area, in degrees. Places inside it count as "located".
LATITUDE_BOUNDS = (49.0, 52.0)
LONGITUDE_BOUNDS = (2.0, 7.0)

EARTH_RADIUS_METRES = 6_371_000.0
