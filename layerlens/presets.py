"""Domain constants of the chest X-ray preset.

Operators take these as default parameters; callers working on another collection
pass their own values.
"""

# The fourteen findings of the collection, in alphabetical order, and the sentinel
# written when an image has none.
FINDINGS = (
    "Atelectasis",
    "Cardiomegaly",
    "Consolidation",
    "Edema",
    "Effusion",
    "Emphysema",
    "Fibrosis",
    "Hernia",
    "Infiltration",
    "Mass",
    "Nodule",
    "Pleural_Thickening",
    "Pneumonia",
    "Pneumothorax",
)
NO_FINDING = "No Finding"

# Separator of the finding list inside the findings text.
LABEL_SEPARATOR = "|"

# Raw sex codes (compared after upper-casing) and the standard value they map to.
GENDER_CODES = (("M", "Male"), ("MALE", "Male"), ("F", "Female"), ("FEMALE", "Female"))
GENDERS = ("Male", "Female")

# Age limits: silver keeps 0..100 inclusive; the analysis cohort keeps ages below 100.
SILVER_AGE_RANGE = (0, 100)
COHORT_AGE_LIMIT = 100

# Ten-year, right-closed age bands (0, 10] .. (90, 100].
BAND_WIDTH = 10
BAND_COUNT = 10

# Layers of the lake and the roles allowed to read each; the analyst sees gold only
# through a restricted projection.
LAYERS = ("bronze", "silver", "gold")
LAYER_ROLES = {
    "bronze": ("engineer", "scientist"),
    "silver": ("scientist",),
    "gold": ("analyst", "scientist"),
}
RESTRICTED_VIEWS = {("gold", "analyst"): ("findings", "age_band")}

# Raw export columns, in file order, with their Spark SQL types.
RAW_COLUMNS = (
    ("image_id", "string"),
    ("findings", "string"),
    ("follow_up", "bigint"),
    ("patient_id", "bigint"),
    ("age", "bigint"),
    ("gender_raw", "string"),
    ("view_position", "string"),
    ("width", "bigint"),
    ("height", "bigint"),
    ("spacing_x", "double"),
    ("spacing_y", "double"),
    ("junk", "double"),
)

# Header line of the CSV export files (the trailing comma is an unnamed 12th field).
EXPORT_HEADER = (
    "image_id,findings,follow_up,patient_id,age,gender_raw,view_position,"
    "width,height,spacing_x,spacing_y,"
)

# Thresholds: pneumonia predictions use a strict cut at 0.2, multi-label ones at 0.5.
BINARY_CUT = 0.2
MULTILABEL_CUT = 0.5
POSITIVE_LABEL = "Pneumonia"

# Seeds and sizes of the training recipes.
SEED = 42
NEGATIVES_PER_POSITIVE = 3
TEST_FRACTION = 0.2
FOLDS = 5
SMOTE_NEIGHBOURS = 5
POSITIVE_WEIGHT = 5.0
MULTILABEL_SAMPLE = 20000
FOREST_TREES = 100

# Image preparation: network input size, per-channel means subtracted in B, G, R
# order for the binary feature network, and per-channel means and deviations in
# R, G, B order for the multi-label network.
IMAGE_SIZE = 224
BGR_MEANS = (103.939, 116.779, 123.68)
RGB_MEANS = (0.485, 0.456, 0.406)
RGB_STDS = (0.229, 0.224, 0.225)

# Image features accepted for modelling.
FEATURE_EXTRACTOR = "frozen_cnn_a"
FEATURE_DIM = 64
