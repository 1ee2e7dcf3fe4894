"""Predict product elasticities and categories from titles and catalogue attributes.

Products are assigned to folds by a hash of their title. Each is predicted by a model trained on the
other folds, so the error on labelled products is a cross-validated estimate of the error on unlabelled ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import (
    clamp,
    double,
    is_finite_positive,
    round_half_even,
)
from pricelever.functions.titles import extract_title_terms
from pricelever.operators.estimation import filter_reliable
from pricelever.operators.ordering import first_per_key
from pricelever.operators.regression import (
    prediction_expr,
    fit_ridge,
    cross_product_aggregates,
)
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import merge_partial_stats, compute_partial_stats
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

FOLDS = 5
MIN_LABELS = 10

# Shrinkage strength: an effect is halved when this many labelled products have the term, brand or family.
TERM_PENALTY, FAMILY_PENALTY = 20.0, 2.0
# The ridge regression on the encodings has few features, so its penalties only guard against a singular system.
FEATURE_PENALTIES = dict.fromkeys(
    ["title_total", "title_top", "title_bottom", "brand", "family", "price"], 0.1
)

# Pseudocount of misclassifications added to each term when computing its confidence.
TERM_CONFIDENCE_SMOOTHING = 2

_FOLD_EXPR = f"int(pmod(xxhash64(product), {FOLDS}))"
_EXPLODE_FOLDS_EXPR = f"explode(sequence(0, {FOLDS - 1}))"


def _compute_term_effects(terms: DataFrame, centres: str) -> DataFrame:
    """Compute an `effects` array per term and product fold, with one element for each predicted fold.

    Each effect excludes the labels of both the predicted fold and the product's own fold.
    """
    fold_stats = terms.groupBy("term", "fold").agg(
        *to_aliased_columns(n="count(*)", labelled="count(label)", total="sum(label)")
    )
    term_stats = fold_stats.groupBy("term").agg(
        *to_aliased_columns(
            folds="sort_array(collect_list(struct(fold, n, labelled, total)))"
        )
    )
    training_folds = "filter(folds, other -> other.labelled > 0 AND other.fold NOT IN (fold, predicted))"
    residual_sum = f"aggregate({training_folds}, 0D, (sum, other) -> sum + other.total - other.labelled * centre)"
    penalty = f"if(startswith(term, 'family='), {double(FAMILY_PENALTY)}, {double(TERM_PENALTY)})"
    smoothed_count = (
        f"aggregate({training_folds}, {penalty}, (sum, other) -> sum + other.labelled)"
    )
    effects = to_aliased_columns(
        effects=f"transform({centres}, (centre, predicted) -> {residual_sum} / {smoothed_count})"
    )
    return term_stats.selectExpr("term", "folds", "inline(folds)").select(
        "term", "fold", "n", *effects
    )


def _target_encode_products(products: DataFrame, centres: str) -> DataFrame:
    """Target-encode each product's title terms, brand and family for every `predicted` fold."""
    terms = products.selectExpr("product", "fold", "label", "explode(terms) AS term")
    term_effects = salted_join(
        terms,
        materialize(_compute_term_effects(terms, centres)),
        ["term", "fold"],
        "product",
    )
    product_effects = term_effects.groupBy("product").agg(
        *to_aliased_columns(found="sort_array(collect_list(struct(term, effects)))")
    )

    def build_effects_expr(condition: str) -> str:
        return f"transform(filter(found, own -> {condition}), own -> own.effects[predicted])"

    title_effects = build_effects_expr("NOT contains(own.term, '=')")
    return add_derived_columns(product_effects, predicted=_EXPLODE_FOLDS_EXPR).select(
        "product",
        "predicted",
        *to_aliased_columns(
            title_total=f"aggregate({title_effects}, 0D, (sum, effect) -> sum + effect)",
            title_top=f"greatest(array_max({title_effects}), 0D)",
            title_bottom=f"least(array_min({title_effects}), 0D)",
            **{
                tag: f"""{build_effects_expr(f"startswith(own.term, '{tag}=')")}[0]"""
                for tag in ("brand", "family")
            },
        ),
    )


def predict_elasticities(
    catalog: DataFrame, estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict an elasticity for every catalogue product from the reliable estimates of other products.

    Each title term, brand and family is target-encoded with the smoothed mean of ln(-elasticity) over other products
    that have it. The encodings are stored in a table, so cardinality is not limited. A small ridge regression per fold
    combines them with the list price. Log-scale errors are roughly symmetric, so the prediction is a median, not a mean.
    """
    labels = filter_reliable(estimates).select(
        "product", *to_aliased_columns(known_elasticity="elasticity")
    )
    tags = "array(concat('brand=', coalesce(brand, '')), concat('family=', coalesce(string(family_id), '')))"
    products = materialize(
        catalog.join(labels, "product", "left").select(
            "product",
            "known_elasticity",
            *to_aliased_columns(
                label="ln(-known_elasticity)",
                fold=_FOLD_EXPR,
                terms=f"concat({extract_title_terms('product')}, {tags})",
                log_list_price=f"if({is_finite_positive('list_price')}, ln(list_price), NULL)",
            ),
        )
    )
    training_means_sql = ", ".join(
        f"coalesce(avg(label) FILTER (WHERE fold != {fold}), 0D)"
        for fold in range(FOLDS)
    )
    num_labels, centres, mean_log_price = products.selectExpr(
        "count(label)",
        f"array({training_means_sql})",
        "coalesce(avg(log_list_price), 0D)",
    ).first()
    if num_labels < MIN_LABELS:
        return products.select(
            "product",
            "known_elasticity",
            *to_aliased_columns(predicted_elasticity="double(NULL)"),
        )

    encoded = _target_encode_products(
        products, f"array({', '.join(map(double, centres))})"
    ).join(products.drop("terms"), "product")
    features = materialize(
        add_derived_columns(
            encoded, price=f"coalesce(log_list_price, {double(mean_log_price)})"
        )
    )
    variables = [*FEATURE_PENALTIES, "label"]
    aggregates = to_aliased_columns(
        **{f"{name}_mean": f"avg({name})" for name in variables},
        **cross_product_aggregates(variables),
    )
    training_stats = (
        features.filter("label IS NOT NULL AND fold != predicted")
        .groupBy("predicted")
        .agg(*aggregates)
    )
    # Safe to broadcast: there is only one row per fold.
    models = broadcast(fit_ridge(training_stats, ["label"], FEATURE_PENALTIES))
    log_magnitude = f"coalesce(label_mean + {prediction_expr('label', list(FEATURE_PENALTIES), '{0} - {0}_mean')}, 0D)"
    elasticity_expr = clamp(
        f"-exp({log_magnitude})", double(settings.min_slope), double(settings.max_slope)
    )
    predictions = add_derived_columns(
        features.filter("fold = predicted").join(models, "predicted", "left"),
        guess=elasticity_expr,
    )
    return predictions.select(
        "product",
        "known_elasticity",
        *to_aliased_columns(predicted_elasticity=round_half_even("guess", 4)),
    )


def _compute_category_votes(terms: DataFrame) -> DataFrame:
    """Return the most frequent out-of-fold category and its `confidence` for each term and fold."""
    counts = terms.groupBy(
        "term", "known_category", *to_aliased_columns(own_fold="fold")
    ).agg(*to_aliased_columns(n="count(*)"))
    support = "sum(if(fold != own_fold AND known_category IS NOT NULL, n, 0))"
    return (
        add_derived_columns(counts, fold=_EXPLODE_FOLDS_EXPR)
        .groupBy("term", "fold", "known_category")
        .agg(
            *to_aliased_columns(
                support=support, held_out="sum(if(fold = own_fold, n, 0))"
            )
        )
        .groupBy("term", "fold")
        .agg(
            *to_aliased_columns(
                vote="min(struct(-support, known_category)).known_category",
                confidence=f"max(support) / (sum(support) + {TERM_CONFIDENCE_SMOOTHING})",
                n="sum(held_out)",
            )
        )
        .filter("confidence > 0 AND n > 0")
    )


def predict_categories(clean_df: DataFrame) -> DataFrame:
    """Predict a category for every product with a clean row, training on the titles of other products.

    The model is a decision list (Yarowsky, 1994): the title term with the highest confidence determines the
    category. It stores one row per term rather than a weight per term and category, so neither the vocabulary
    nor the number of categories is limited. Titles with only unseen terms get the most frequent category.
    """
    product_stats = merge_partial_stats(
        compute_partial_stats(clean_df, ["product", "category"], DEFAULTS),
        ["product"],
        DEFAULTS,
    )
    products = materialize(
        product_stats.select(
            "product", *to_aliased_columns(known_category="category", fold=_FOLD_EXPR)
        )
    )
    # Add an empty term to every title as a fallback that votes for the most frequent category.
    terms = add_derived_columns(
        products, term=f"explode(array_append({extract_title_terms('product')}, ''))"
    )
    votes = salted_join(
        terms,
        materialize(_compute_category_votes(terms)),
        ["term", "fold"],
        "product",
        "left",
    )
    top_votes = first_per_key(votes, ["product"], [desc("confidence"), "term"])
    return top_votes.select(
        "product", "known_category", *to_aliased_columns(predicted_category="vote")
    )
