"""The survey's data model as plain data.

Every report, feature, validation and scoring job reads its column names,
code lists and category orders from here, so the three places that clean
the survey (reports, model training, request scoring) cannot drift apart.
"""

from __future__ import annotations

# Raw export columns, in export order. The answers keep the export's names.
SURVEY_ANSWER_COLUMNS = [
    "Gender", "Age", "Height", "Weight", "family_history", "FAVC", "FCVC", "NCP",
    "CAEC", "SMOKE", "CH2O", "SCC", "FAF", "TUE", "CALC", "MTRANS", "Obesity",
]
SURVEY_NUMERIC_COLUMNS = ["Age", "Height", "Weight", "FCVC", "NCP", "CH2O", "FAF", "TUE"]
SURVEY_KEY_COLUMNS = ["response_id", "revision"]
SURVEY_META_COLUMNS = [
    "response_id", "revision", "respondent_id", "campaign_id", "submitted_at", "received_at",
]

# Raw answer value -> Portuguese display value, per code list.
GENDER_LABELS = {"Male": "Masculino", "Female": "Feminino"}
YES_NO_LABELS = {"yes": "Sim", "no": "Não"}
FREQUENCY_LABELS = {
    "no": "Não", "Sometimes": "As vezes", "Frequently": "Frequentemente", "Always": "Sempre",
}
TRANSPORT_LABELS = {
    "Public_Transportation": "Transporte publico", "Walking": "Caminhando",
    "Automobile": "Veiculo", "Motorbike": "Motocicleta", "Bike": "Bicicleta",
}

# Recorded weight level -> label used by the reports (lightest level reads "Peso Abaixo").
REPORT_LEVEL_LABELS = {
    "Insufficient_Weight": "Peso Abaixo",
    "Normal_Weight": "Peso Normal",
    "Overweight_Level_I": "Sobrepeso I",
    "Overweight_Level_II": "Sobrepeso II",
    "Obesity_Type_I": "Obesidade I",
    "Obesity_Type_II": "Obesidade II",
    "Obesity_Type_III": "Obesidade III",
}
# Recorded weight level -> label the model is trained on (lightest is "Peso Insuficiente").
MODEL_LEVEL_LABELS = {
    "Insufficient_Weight": "Peso Insuficiente",
    "Normal_Weight": "Peso Normal",
    "Overweight_Level_I": "Sobrepeso I",
    "Overweight_Level_II": "Sobrepeso II",
    "Obesity_Type_I": "Obesidade I",
    "Obesity_Type_II": "Obesidade II",
    "Obesity_Type_III": "Obesidade III",
}
# Report level -> the four weight groups of the dashboard.
LEVEL_GROUPS = {
    "Peso Abaixo": "Peso Abaixo",
    "Peso Normal": "Peso Normal",
    "Sobrepeso I": "Sobrepeso",
    "Sobrepeso II": "Sobrepeso",
    "Obesidade I": "Obesidade",
    "Obesidade II": "Obesidade",
    "Obesidade III": "Obesidade",
}

# Display orders, lightest first.
REPORT_LEVEL_ORDER = list(REPORT_LEVEL_LABELS.values())
MODEL_LEVEL_ORDER = list(MODEL_LEVEL_LABELS.values())
GROUP_ORDER = ["Peso Abaixo", "Peso Normal", "Sobrepeso", "Obesidade"]
GENDER_SEGMENTS = ["Masculino", "Feminino"]

# Model codes of the raw answers.
GENDER_CODES = {"Male": 1, "Female": 0}
YES_NO_CODES = {"yes": 1, "no": 0}
FREQUENCY_CODES = {"Sometimes": 1, "Frequently": 2, "Always": 3}

# Transport dummies kept by the one-hot encoding; Automobile is the all-zero baseline.
TRANSPORT_DUMMIES = [
    ("transport_bike", "Bike"),
    ("transport_motorbike", "Motorbike"),
    ("transport_public_transportation", "Public_Transportation"),
    ("transport_walking", "Walking"),
]

# The 20 model features, in the fixed order of training and scoring.
FEATURE_ORDER = [
    "gender", "age", "height", "weight", "family_history", "high_calorie_food",
    "vegetables", "main_meals", "snacking", "smoker", "water", "tracks_calories",
    "activity", "screen_time", "alcohol", "bmi",
    "transport_bike", "transport_motorbike", "transport_public_transportation",
    "transport_walking",
]
# The eleven standardized features, in statistics order.
STANDARDIZED_FEATURES = [
    "age", "height", "weight", "vegetables", "main_meals", "snacking", "water",
    "activity", "screen_time", "alcohol", "bmi",
]

# Display severity of a model label: the first substring found wins, else green.
SEVERITY_RULES = [("Obesidade", "red"), ("Sobrepeso", "orange"), ("Peso Insuficiente", "#555555")]
SEVERITY_DEFAULT = "green"

# Prediction form options, in Portuguese, as a request carries them.
FORM_YES_NO_CODES = {"Sim": 1, "Não": 0}
FORM_GENDER_CODES = {"Masculino": 1, "Feminino": 0}
FORM_FREQUENCY_CODES = {"Não": 0, "As vezes": 1, "Frequentemente": 2, "Sempre": 3}
FORM_TRANSPORT_DUMMIES = [
    ("transport_bike", "Bicicleta"),
    ("transport_motorbike", "Motocicleta"),
    ("transport_public_transportation", "Transporte publico"),
    ("transport_walking", "Caminhando"),
]
FORM_TRANSPORT_OPTIONS = ["Transporte publico", "Caminhando", "Veiculo", "Motocicleta", "Bicicleta"]

# Request fields in request-table order, with the form's limits.
# ("range", low, high, whole) checks an inclusive numeric range; ("options", values) an exact option.
REQUEST_FIELDS = [
    ("gender", ("options", ["Masculino", "Feminino"])),
    ("age", ("range", 15.0, 65.0, True)),
    ("height", ("range", 1.0, 2.5, False)),
    ("weight", ("range", 30.0, 200.0, False)),
    ("family_history", ("options", ["Sim", "Não"])),
    ("high_calorie_food", ("options", ["Sim", "Não"])),
    ("vegetables", ("range", 1.0, 3.0, True)),
    ("main_meals", ("range", 1.0, 4.0, True)),
    ("snacking", ("options", ["Não", "As vezes", "Frequentemente", "Sempre"])),
    ("smoker", ("options", ["Sim", "Não"])),
    ("water", ("range", 1.0, 3.0, True)),
    ("tracks_calories", ("options", ["Sim", "Não"])),
    ("activity", ("range", 0.0, 3.0, True)),
    ("screen_time", ("range", 0.0, 2.0, True)),
    ("alcohol", ("options", ["Não", "As vezes", "Frequentemente", "Sempre"])),
    ("transport", ("options", FORM_TRANSPORT_OPTIONS)),
]

# Limits of the prediction form applied to cleaned survey values (inclusive), in report order.
FORM_LIMITS = [
    ("age", 15.0, 65.0),
    ("height", 1.0, 2.5),
    ("weight", 30.0, 200.0),
    ("main_meals", 1.0, 4.0),
    ("water", 1.0, 3.0),
    ("activity", 0.0, 3.0),
    ("screen_time", 0.0, 2.0),
    ("vegetables", 1.0, 3.0),
]

# Categorical export columns and their code lists, for profiling unlisted values.
CATEGORY_CODE_LISTS = [
    ("Gender", list(GENDER_LABELS)),
    ("family_history", list(YES_NO_LABELS)),
    ("FAVC", list(YES_NO_LABELS)),
    ("CAEC", list(FREQUENCY_LABELS)),
    ("SMOKE", list(YES_NO_LABELS)),
    ("SCC", list(YES_NO_LABELS)),
    ("CALC", list(FREQUENCY_LABELS)),
    ("MTRANS", list(TRANSPORT_LABELS)),
    ("Obesity", list(REPORT_LEVEL_LABELS)),
]

# Text that the CSV exports write for a missing value (pandas' default set).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Holdout split: seed and test share (an 80/20 split) of model training.
SPLIT_SEED = 42
TEST_FRACTION = 0.2

# Random forest settings: 100 trees, seed 42, 4 of 20 features tried per split.
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_FEATURES_PER_SPLIT = "4"
