"""Road segments: geometry parsing, merging segments into roads, and road status.

Road features arrive one row per GeoJSON feature in file order:
``feature_no``, ``properties`` (name, length in metres) and ``geometry`` (type,
coordinates as JSON text, positions as [longitude, latitude]).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from roadpulse.functions.status import BLUE, status_colour
from roadpulse.operators.ordered import id_bucket, previous_row, running_total, time_bucket

POINT = "array<double>"
LINE = "array<array<double>>"
LINES = "array<array<array<double>>>"
# Ranks of first-seen features are counted in ranges of this many feature numbers.
FEATURE_BUCKET = 100_000


def parse_features(features: DataFrame) -> DataFrame:
    """Name, length, type and parsed coordinates of every feature.

    ``lines`` holds the feature's position lists when it is a LineString (one
    list) or MultiLineString (its lists); Points, Polygons and unknown types hold
    none.  ``n_lines``/``n_points`` count position lists and positions at any
    depth, null when the coordinates do not parse for the type.
    """
    kind = F.col("geometry.type")
    text = F.col("geometry.coordinates")
    point = F.from_json(text, POINT)
    line = F.from_json(text, LINE)
    lines = F.from_json(text, LINES)
    parsed_lines = (F.when(kind == "LineString", F.when(line.isNotNull(), F.array(line)))
                    .when(kind.isin("MultiLineString", "Polygon"), lines))
    n_lines = (F.when(kind == "Point", F.when(point.isNotNull(), F.lit(0)))
               .otherwise(F.size(parsed_lines)))
    n_points = (F.when(kind == "Point", F.when(point.isNotNull(), F.lit(1)))
                .otherwise(F.aggregate(parsed_lines, F.lit(0), lambda acc, ln: acc + F.size(ln))))
    is_line = kind.isin("LineString", "MultiLineString")
    return features.select(
        "feature_no",
        F.col("properties.name").alias("name"),
        F.col("properties.length").alias("length"),
        kind.alias("geom_type"),
        F.when(parsed_lines.isNotNull() | (kind == "Point"), n_lines).cast("int").alias("n_lines"),
        n_points.cast("int").alias("n_points"),
        F.when(is_line, parsed_lines).alias("lines"))


def named_features(parsed: DataFrame) -> DataFrame:
    """Features with a usable road name: not null, not empty, not 'nan'."""
    name = F.col("name")
    return parsed.filter(name.isNotNull() & (name != "") & (name != "nan"))


def dissolve_roads(parsed: DataFrame) -> DataFrame:
    """One road per exact name: first-seen ordinal and id, total length, line counts."""
    named = named_features(parsed)
    length = F.coalesce(F.nanvl(F.col("length"), F.lit(0.0)), F.lit(0.0))
    line_count = F.coalesce(F.size("lines"), F.lit(0))
    point_count = F.coalesce(F.aggregate("lines", F.lit(0).cast("bigint"),
                                         lambda acc, ln: acc + F.size(ln)), F.lit(0).cast("bigint"))
    roads = (named.groupBy("name")
             .agg(F.min("feature_no").alias("first_feature"),
                  F.sum(length).alias("total_length"),
                  F.count(F.lit(1)).alias("n_features"),
                  F.sum(line_count).alias("n_lines"),
                  F.sum(point_count).alias("n_points")))
    ranked = running_total(roads, [], ["first_feature"],
                           id_bucket(F.col("first_feature"), FEATURE_BUCKET), F.lit(1), "_rank")
    ordinal = (F.col("_rank") - 1).cast("bigint")
    return ranked.select(F.concat(F.lit("LOC_"), ordinal.cast("string")).alias("id"),
                         ordinal.alias("ordinal"), "name", "total_length", "n_features",
                         "n_lines", "n_points", "first_feature")


def road_lines(parsed: DataFrame, roads: DataFrame) -> DataFrame:
    """One row per line of each road, numbered from 1 by feature order and list position."""
    named = named_features(parsed).filter(F.col("lines").isNotNull())
    exploded = named.select("name", "feature_no", F.posexplode("lines").alias("line_pos", "line"))
    with_id = exploded.join(roads.select("id", "name"), "name")
    numbered = running_total(with_id, ["id"], ["feature_no", "line_pos"],
                             id_bucket(F.col("feature_no"), FEATURE_BUCKET), F.lit(1), "line_no")
    return numbered.select(
        "id", F.col("line_no").cast("int").alias("line_no"), "feature_no",
        F.size("line").cast("int").alias("n_points"),
        F.element_at(F.element_at("line", 1), 1).alias("first_lon"),
        F.element_at(F.element_at("line", 1), 2).alias("first_lat"),
        "line")


def road_extent(parsed: DataFrame) -> DataFrame:
    """Bounding box of all positions of all road lines; no row when there are none."""
    positions = F.flatten("lines")
    lon = F.transform(positions, lambda p: F.element_at(p, 1))
    lat = F.transform(positions, lambda p: F.element_at(p, 2))
    per_feature = named_features(parsed).filter(F.size(positions) > 0).select(
        F.array_min(lon).alias("lo_lon"), F.array_max(lon).alias("hi_lon"),
        F.array_min(lat).alias("lo_lat"), F.array_max(lat).alias("hi_lat"))
    box = per_feature.agg(F.min("lo_lon").alias("min_lon"), F.min("lo_lat").alias("min_lat"),
                          F.max("hi_lon").alias("max_lon"), F.max("hi_lat").alias("max_lat"))
    return box.filter(F.col("min_lon").isNotNull())


def km_text(metres: Column) -> Column:
    """Kilometres with two decimals, rounded from the exact binary value, halves upward.

    Null for null and for values that aren't finite.
    """
    km = F.abs(metres / 1000.0)
    fraction = ((km - F.floor(km)) * 2.0 ** 60).cast("bigint").cast("decimal(20,0)")      # exact from 0.004 on
    whole_div = lambda a, b: F.call_function("div", a, b)
    total = F.floor(km) * 100 + whole_div(fraction * 200 + 2 ** 60, F.lit(2 ** 61).cast("decimal(20,0)"))
    small = F.concat(whole_div(total, F.lit(100)).cast("string"), F.lit("."), F.lpad((total % 100).cast("string"), 2, "0"))
    text = F.when(km < 1e12, small).when(~F.isnan(km), km.try_cast("decimal(38,2)").cast("string"))
    return F.concat(F.when(metres < 0, "-").otherwise(""), text)


def road_labels(roads: DataFrame) -> DataFrame:
    """Popup text per road: name and total length in kilometres."""
    km = km_text(F.col("total_length"))
    return (roads.withColumn("total_km", km)
            .select("id", "total_km",
                    F.concat(F.lit("<b>"), F.col("name"), F.lit("</b><br>Total Length: "),
                             F.col("total_km"), F.lit(" km")).alias("popup")))


def road_name_variants(parsed: DataFrame) -> DataFrame:
    """Folded road names covering two or more exact names."""
    from roadpulse.functions.text import fold_name

    per_name = named_features(parsed).groupBy("name").agg(F.count(F.lit(1)).alias("_features"))
    folded = per_name.withColumn("folded_name", fold_name(F.col("name")))
    return (folded.groupBy("folded_name")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sum("_features").alias("features"),
                 F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.col("variants") >= 2))


def road_status(latest: DataFrame, roads: DataFrame) -> DataFrame:
    """Colour of each road whose id has a sensor's newest status."""
    return (latest.join(roads.select("id", "name"), F.col("sensor_id") == F.col("id"))
            .select("id", "name", "label", status_colour(F.col("label")).alias("colour")))


def road_map(latest: DataFrame, roads: DataFrame, unmatched: Observation) -> DataFrame:
    """Every road with its sensor's newest label (if any) and colour (blue without one).

    ``unmatched`` receives the number of ``sensors`` without a road once the map has been computed.
    """
    labels = latest.select(F.col("sensor_id").alias("id"), "label")
    both = roads.join(labels, "id", "full_outer").observe(unmatched, F.count(F.when(F.col("name").isNull(), 1)).alias("sensors"))
    return (both.filter(F.col("name").isNotNull())
            .select("id", "name", km_text(F.col("total_length")).alias("total_km"), "label",
                    F.coalesce(status_colour(F.col("label")), F.lit(BLUE)).alias("colour")))


def road_layer(parsed: DataFrame, roads: DataFrame, latest: DataFrame) -> DataFrame:
    """Every road with its newest label, colour and all its lines in feature order."""
    own = F.struct("feature_no", F.coalesce("lines", F.array().cast(LINES)).alias("lines"))
    lines = named_features(parsed).groupBy("name").agg(F.array_sort(F.collect_list(own)).alias("own")).select(
        "name", F.flatten(F.transform("own", lambda f: f["lines"])).alias("coordinates"))
    labels = latest.select(F.col("sensor_id").alias("id"), "label")
    return roads.join(lines, "name").join(labels, "id", "left").select(
        "id", "ordinal", "name", "total_length", "label",
        F.coalesce(status_colour(F.col("label")), F.lit(BLUE)).alias("colour"), "coordinates")


def unmatched_sensors(parsed_predictions: DataFrame, roads: DataFrame) -> DataFrame:
    """Sensors with prediction records whose id matches no road, with their record count."""
    per_sensor = (parsed_predictions.filter(F.col("sensor_id") != "")
                  .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("messages")))
    return per_sensor.join(roads.select(F.col("id").alias("sensor_id")), "sensor_id", "left_anti")


def road_label_counts(labelled_predictions: DataFrame, roads: DataFrame) -> DataFrame:
    """Landed labelled predictions per road and label (sensors without a road left out)."""
    per_sensor = (labelled_predictions.groupBy("sensor_id", "label")
                  .agg(F.count(F.lit(1)).alias("messages")))
    return (per_sensor.join(roads.select("id"), F.col("sensor_id") == F.col("id"))
            .select("id", "label", "messages"))


def road_congestion_ranking(windows: DataFrame, roads: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` roads by share of congested prediction windows."""
    per_sensor = (windows.groupBy("sensor_id")
                  .agg(F.count(F.lit(1)).alias("windows"),
                       F.count(F.when(F.col("label") == 2, 1)).alias("congested")))
    per_road = (per_sensor.join(roads.select("id", "name"), F.col("sensor_id") == F.col("id"))
                .withColumn("share", F.col("congested") / F.col("windows")))
    order = [F.col("share").desc(), F.col("congested").desc(), F.col("id").asc()]
    best = per_road.orderBy(*order).limit(top)
    from pyspark.sql import Window

    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "id", "name", "windows", "congested", "share")


def road_status_history(labelled_predictions: DataFrame, roads: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Per road: the intervals in which its messages carried one label, in order."""
    of_roads = labelled_predictions.join(roads.select("id"), F.col("sensor_id") == F.col("id"))
    order = ["broker_time", "msg_offset", "topic_partition"]
    known = previous_row(of_roads, ["id"], order, time_bucket(F.col("broker_time"), bucket_s), ["label"])
    begins = (F.col("prev_label").isNull() | (F.col("prev_label") != F.col("label"))).cast("bigint")
    numbered = running_total(known.withColumn("begins", begins), ["id"], order,
                             time_bucket(F.col("broker_time"), bucket_s), F.col("begins"), "interval_no")
    intervals = numbered.groupBy("id", "interval_no").agg(
        F.first("label").alias("label"), F.min("broker_time").alias("valid_from"), F.count(F.lit(1)).alias("messages"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("interval_no"))
    return intervals.select("id", "interval_no", "label", status_colour(F.col("label")).alias("colour"),
                            "valid_from", following.alias("valid_to"), "messages")
