"""Fixed names, defaults and tuning values shared by every job."""

# Candidate regulatory element classes, in output (byte) order.
LABELS = ("CA", "CA-CTCF", "CA-H3K4me3", "CA-TF", "PLS", "TF", "dELS", "pELS")

# Regulatory evidence flags attached to each variant, in output order.
EVIDENCE_FLAGS = ("ChIP", "Chromatin_accessibility", "QTL", "PWM")

# Populations of the allele frequency table; each has an AF_<population> column.
POPULATIONS = ("AFR", "AMR", "EAS", "EUR", "SAS")

# Conservation tracks, which always come last among the track columns, in this order.
CONSERVATION_TRACKS = ("RoCC", "UCE")

# Variant columns that open every annotated table.
VARIANT_COLUMNS = ("chrom", "start", "end", "variant_id", "ref", "alt")

# Value given to a missing allele frequency and to a missing pathogenicity score.
AF_DEFAULT = 1e-7
SCORE_DEFAULT = 0.0

# Bin width, in bases, of the binned interval joins.  Track intervals and elements
# are a few hundred bases long, so most of them fall into one or two bins.
BIN_WIDTH = 1024

# Bin width for joins against whole blocks, which span megabases.
BLOCK_BIN_WIDTH = 1 << 20

# Rows per Parquet row group in the collated genome-wide table.
COLLATED_ROW_GROUP_ROWS = 100_000
