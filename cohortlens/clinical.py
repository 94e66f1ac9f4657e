"""Domain constants shared across jobs."""

# Labs used as features, mapping each column name to its test name in the observations table.
LAB_NAMES = {"wbc": "WBC", "hemoglobin": "Hemoglobin", "creatinine": "Creatinine"}
LABS = tuple(LAB_NAMES)

# A lab value is abnormal when it is strictly above its threshold.
LAB_THRESHOLDS = {"wbc": 12.0, "creatinine": 2.0}

# A score or probability at or above this threshold predicts an ICU stay.
RISK_THRESHOLD = 0.5

# Number of nearest neighbours used for a risk score, a cohort and a distance distribution, respectively.
NUM_NEIGHBORS = 10
COHORT_SIZE = 50
DISTRIBUTION_SIZE = 100

EMBEDDING_DIM = 384
SEED = 42
