"""Production settings shared by the corpus queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.mixing import MixtureLevel, MixtureRecipe
from orderloom.llm.simhash import Ring

END_OF_DOCUMENT = 2
SHARDS = 16
MIN_COSINE = 0.98
SHINGLE_WORDS = 3
SIMHASH_RING = Ring(max_distance=3)

# Gibberish and unrelated languages score below this threshold, even in a known script. Clean text
# in a single known language scores above it, almost always from the first word.
MIN_LANGUAGE_SCORE = 0.4

# Curated sources by domain. All other sources default to the open web domain.
OPEN_DOMAIN = "web"
CURATED_DOMAINS = {
    "encyclopedia": ("src1", "src2", "src3", "src4", "src5"),
    "books": ("src6", "src7", "src8", "src9"),
    "forums": ("src10", "src11", "src12"),
}

MIXTURE = MixtureRecipe(
    levels=(
        MixtureLevel(
            "domain", {"web": 0.4, "encyclopedia": 0.3, "books": 0.2, "forums": 0.1}
        ),
        MixtureLevel(
            "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, default=0.05
        ),
        MixtureLevel("source"),
    ),
    share=0.8,
    max_epochs=2,
    seed=17,
)


def with_domain(documents: DataFrame) -> DataFrame:
    """Add the `domain` that each document's `source` belongs to."""
    cases = [
        F.when(F.col("source").isin(*sources), d)
        for d, sources in CURATED_DOMAINS.items()
    ]
    return documents.withColumn("domain", F.coalesce(*cases, F.lit(OPEN_DOMAIN)))
