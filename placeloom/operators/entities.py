"""Entity resolution: cluster listings of the same shop and merge them into one record.

No single field is reliable: names repeat within a town, names and streets are misspelt, any field
may be missing, and unrelated places are geocoded to the same town centre. Per-field weights are
therefore summed into a match score, and each shop is a connected component of the pairs that reach
the threshold.

Candidate pairs come from blocking. A block holds the listings of one brand, in one postal code or
grid cell, that agree on two of name, street, house number and floor area. The result is equivalent
to comparing all pairs in every block. Listings with identical match fields are deduplicated first.
In an oversized block, each listing is first compared with a few others; those outside the largest
component are then compared with all the rest, in tiles of bounded size. The cost is linear in the
listings of one shop, and quadratic only between shops, where it is distributed across tasks.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.geo import grid_cell, is_in_service_area, metres_between
from placeloom.functions.lists import service_set
from placeloom.functions.text import normalize_text, trim_to_null
from placeloom.operators.components import connected_components
from placeloom.operators.geography import with_position
from placeloom.operators.skew import join_group_summary, lookup_join
from placeloom.runtime import tuning
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count

SAME_SHOP_METRES = 50
APART_METRES = 500
MATCH_SCORE = 7

# (agreement, disagreement) weights per field. A field that is null on either side contributes
# nothing, and a fuzzy match scores slightly less than an exact match.
_FIELD_WEIGHTS = {
    "name": (2, -3),
    "street": (3, -8),
    "house": (3, -8),
    "floor_m2": (3, -2),
    "locality": (1, -1),
    "place_type": (0, -1),
    "position": (2, -3),
}
_FUZZY_MATCH_FIELDS = ("name", "street")
_MISSPELLING_COST = 0.5
_MAX_EDITS, _CHARACTERS_PER_EDIT = 2, 5

_AREAS = ("locality", "cell")
_BLOCKING_FIELDS = ("name", "street", "house", "floor_m2")
_CELLS_PER_DEGREE = 256

# Sets the number of first-pass tiles in an oversized block. Does not affect results.
_LISTINGS_PER_INITIAL_TILE = 4
_TILE = ["block", "tile"]

_ACCENTED = "àâäáçèéêëìíîïñòóôöùúûüÿ"
_PLAIN = "aaaaceeeeiiiinoooouuuuy"


def resolve(places: DataFrame) -> DataFrame:
    """Return one row per listing, with its shop's `entity_id`, `listing_count` and merged record.

    Each merged field comes from the oldest listing with a valid value. Services are the union
    across all of the shop's listings.
    """
    match_fields, row_count = checkpoint_with_count(
        _group_exact_duplicates(_normalize_match_fields(places))
    )
    clusters = _cluster_listings(match_fields, row_count)
    listings = places.join(
        clusters, F.col("place_id") == F.col("id"), "left"
    ).withColumn("shop", F.coalesce("component", "place_id"))
    members = listings.select("shop", "place_id", "brand")
    merged = _merge_listings(listings)
    joined = lookup_join(
        members, merged, ["shop"], spread_by="place_id", lookup_rows=row_count
    )
    return joined.drop("shop")


def _sorted_name_tokens(name: Column) -> Column:
    """Lowercase a name, strip accents, punctuation and parenthesised text, and sort its tokens."""
    normalized = F.translate(F.lower(name), _ACCENTED, _PLAIN)
    tokens = F.split(normalized, r"\([^()]*+\)|[^\p{L}\p{N}]")
    return F.array_join(F.sort_array(F.array_remove(tokens, "")), " ")


def _normalize_match_fields(places: DataFrame) -> DataFrame:
    """Select the normalised match fields. `locality` is the postal code, falling back to city."""
    lat, lon = F.col("lat"), F.col("lon")
    house_number = F.regexp_replace(
        F.lower("address.house_number"), r"^\s*+0+(?=[0-9])|\s", ""
    )
    cell = F.array(grid_cell(lat, _CELLS_PER_DEGREE), grid_cell(lon, _CELLS_PER_DEGREE))
    return with_position(places).select(
        F.col("place_id").alias("id"),
        F.nullif(_sorted_name_tokens(F.col("place_name")), F.lit("")).alias("name"),
        normalize_text(F.col("address.street_name")).alias("street"),
        F.nullif(house_number, F.lit("")).alias("house"),
        F.coalesce(
            trim_to_null(F.col("address.postal")), normalize_text(F.col("address.city"))
        ).alias("locality"),
        F.when(is_in_service_area(lat, lon), cell).alias("cell"),
        *("brand", "place_type", "floor_m2", "lat", "lon"),
    )


def _group_exact_duplicates(match_fields: DataFrame) -> DataFrame:
    """Return each `id` and its `values`, with their count (`copies`) and oldest ID (`node`)."""
    packed = match_fields.select(
        "id", F.struct(*match_fields.drop("id").columns).alias("values")
    )
    aggregations = F.min("id").alias("node"), F.count("*").alias("copies")
    return join_group_summary(packed, "values", *aggregations, spread_by="id")


def _cluster_listings(match_fields: DataFrame, row_count: int) -> DataFrame:
    """Return the `id` and `component` label of each listing that is a match candidate."""
    tile_rows = tuning.MATCH_TILE_ROWS.of(match_fields.sparkSession)
    members = checkpoint(_members(match_fields.filter(F.col("id") == F.col("node"))))
    is_oversized = F.col("size") > tile_rows

    # In an oversized block, assign each listing to two tiles so the overlap connects large clusters.
    num_tiles = F.when(
        is_oversized, F.ceil(F.col("size") / _LISTINGS_PER_INITIAL_TILE)
    ).otherwise(1)
    tile_ids = F.array_distinct(
        F.array(_assign_tile(num_tiles, 0), _assign_tile(num_tiles, 1))
    )
    tiled = members.withColumn("tile", F.explode(tile_ids))
    components = connected_components(
        _match_pairs(tiled, tiled, F.col("a.node") < F.col("b.node"))
    )

    oversized_blocks = members.filter(is_oversized)
    if not oversized_blocks.isEmpty():
        missed_edges = _link_minor_components(
            checkpoint(_with_component(oversized_blocks, components)), tile_rows
        )
        components = connected_components(missed_edges.union(components))
    clusters = _with_component(members.select("node").distinct(), components)
    listing_nodes = match_fields.select("id", "node")
    return lookup_join(
        listing_nodes, clusters, ["node"], spread_by="id", lookup_rows=row_count
    ).drop("node")


def _members(distinct_listings: DataFrame) -> DataFrame:
    """Return one row per `node` and candidate `block`, with its `values` and the block `size`.

    A listing without a street or house number is ambiguous, so it only matches within blocks that
    have no conflicting addresses. A listing's score against itself is an upper bound on its score
    against any other, so listings whose self-score is below the threshold are excluded.
    """

    def build_blocking_key(area: str, fields: tuple[str, ...]) -> Column:
        is_complete = (
            F.isnotnull(area) & F.isnotnull(fields[0]) & F.isnotnull(fields[1])
        )
        return F.when(
            is_complete, F.xxhash64(F.lit(" ".join(fields)), "brand", area, *fields)
        )

    blocking_keys = [
        build_blocking_key(*rule)
        for rule in product(_AREAS, combinations(_BLOCKING_FIELDS, 2))
    ]
    address_hashes = [
        F.when(F.isnotnull(field), F.hash(field)).alias(field)
        for field in ("street", "house")
    ]
    same_street, same_house = (
        F.min(field).eqNullSafe(F.max(field)) for field in ("street", "house")
    )
    block_assignments = distinct_listings.select("node", "copies", "values.*").select(
        "node",
        "copies",
        *address_hashes,
        F.explode(F.array(*blocking_keys)).alias("block"),
    )
    members = join_group_summary(
        block_assignments.dropna(subset="block"),
        "block",
        F.count("*").alias("size"),
        F.sum("copies").alias("listings"),
        same_street.alias("one_street"),
        same_house.alias("one_house"),
        spread_by="node",
        # Pairs with different house numbers never reach the threshold, and pairs with the same
        # number also share a block keyed on it.
        having=(F.col("listings") > 1) & F.col("one_house"),
    )
    values = F.col("values")
    matchable_nodes = distinct_listings.filter(
        _match_score(values, values) >= MATCH_SCORE
    ).select("node", "values")
    return (
        members.filter(
            F.col("one_street") | (F.isnotnull("street") & F.isnotnull("house"))
        )
        .select("node", "block", "size")
        .join(matchable_nodes, "node")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `node`. An isolated node is its own component."""
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _assign_tile(num_tiles: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("block", "node", F.lit(seed)), num_tiles)


def _link_minor_components(members: DataFrame, tile_rows: int) -> DataFrame:
    """Find edges from listings outside each block's largest component to any other component."""
    largest = F.max(F.struct("count", "component"))
    num_grid_rows = F.ceil((F.sum("count") - largest["count"]) / tile_rows)
    grids = (
        members.groupBy("block", "component")
        .count()
        .groupBy("block")
        .agg(largest["component"].alias("main"), num_grid_rows.alias("rows"))
        .filter(F.col("rows") > 0)
    )
    unresolved = lookup_join(members, grids, ["block"], spread_by="node").withColumns(
        {
            "columns": F.ceil(F.col("size") / tile_rows),
            "is_stray": F.col("component") != F.col("main"),
        }
    )
    num_partitions = tuning.shuffle_partitions(members.sparkSession)

    def replicate_to_tiles(hash_axis: str, replica_axis: str) -> DataFrame:
        replica_index = F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1))
        replicated = unresolved.withColumn(
            hash_axis, _assign_tile(F.col(f"{hash_axis}s"), 0)
        ).withColumn(replica_axis, replica_index)
        # Tiles are small but compute-heavy, so stop Spark from coalescing partitions by byte size.
        return replicated.withColumn("tile", F.struct("row", "column")).repartition(
            num_partitions, *_TILE
        )

    is_cross_component = ~F.col("b.is_stray") | (
        F.col("a.component") < F.col("b.component")
    )
    return _match_pairs(
        replicate_to_tiles("row", "column").filter("is_stray"),
        replicate_to_tiles("column", "row"),
        is_cross_component,
    )


def _match_pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Return edges (`a`, `b`) for same-tile pairs that meet `condition` and the score threshold."""
    return (
        left.alias("a")
        .join(right.alias("b"), _TILE)
        .filter(
            condition
            & (_match_score(F.col("a.values"), F.col("b.values")) >= MATCH_SCORE)
        )
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )


def _match_score(left: Column, right: Column) -> Column:
    def score_field(field: str) -> Column:
        match_weight, mismatch_weight = _FIELD_WEIGHTS[field]
        if field == "position":
            has_positions = left["cell"].isNotNull() & right["cell"].isNotNull()
            metres = metres_between(
                left["lat"], left["lon"], right["lat"], right["lon"]
            )
            distance_weight = F.when(metres <= SAME_SHOP_METRES, match_weight)
            return F.when(
                has_positions,
                distance_weight.when(metres > APART_METRES, mismatch_weight),
            )
        a, b = left[field], right[field]
        weight = F.when(a == b, match_weight)
        if field in _FUZZY_MATCH_FIELDS:
            allowed_edits = F.greatest(F.length(a), F.length(b)) / _CHARACTERS_PER_EDIT
            is_fuzzy_match = F.levenshtein(a, b, _MAX_EDITS).between(1, allowed_edits)
            weight = weight.when(is_fuzzy_match, match_weight - _MISSPELLING_COST)
        return weight.when(a != b, mismatch_weight)

    return sum(F.coalesce(score_field(field), F.lit(0)) for field in _FIELD_WEIGHTS)


def _merge_listings(listings: DataFrame) -> DataFrame:
    position = F.col("geo_coordinates")
    has_valid_position = is_in_service_area(position["latitude"], position["longitude"])
    values = {
        "place_name": trim_to_null(F.col("place_name")),
        "place_type": trim_to_null(F.col("place_type")),
        "floor_m2": F.col("floor_m2"),
        "postal": trim_to_null(F.col("address.postal")),
        "street_name": trim_to_null(F.col("address.street_name")),
        "house_number": trim_to_null(F.col("address.house_number")),
        "lat": F.when(has_valid_position, position["latitude"]),
        "lon": F.when(has_valid_position, position["longitude"]),
    }
    oldest_non_null = [
        F.min_by(value, F.when(value.isNotNull(), F.col("place_id"))).alias(name)
        for name, value in values.items()
    ]
    services = F.posexplode_outer(service_set(F.col("handover_services"))).alias(
        "nth", "service"
    )
    return (
        listings.select("*", services)
        .groupBy("shop")
        .agg(
            F.min("place_id").alias("entity_id"),
            F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("listing_count"),
            *oldest_non_null,
            F.sort_array(F.collect_set("service")).alias("services"),
        )
    )
