"""Rule vocabularies for studies of nanoparticles and the placenta.

Vocabularies are lists of the terms that papers use, in plain words. :func:`named` turns them
into patterns: a term stands as whole words, a space in it also matches a hyphen or nothing
between its words, and a final ``*`` allows any ending. Rules stand in the order of their
priority (*first* rules) or of their output (*all* rules). The cues of topic, charge, stage,
duration, transfer and accumulation are patterns, since their exact reach is part of their
definition.
"""

from __future__ import annotations

import re

from litmine.functions.rules import Cue


def named(*terms: str) -> Cue:
    """A pattern that matches any of the terms in lower-cased text."""
    def one(term: str) -> str:
        words = r"[\s-]?".join(map(re.escape, term.removesuffix("*").split(" ")))
        return words + ("" if term.endswith("*") else r"(?![\p{L}\p{N}])")
    # The first letters are looked at first, since looking back at each place is slow.
    first = "".join(sorted({term[0] for term in terms}))
    return Cue(rf"(?=[{first}])(?<![\p{{L}}\p{{N}}])(?:" + "|".join(map(one, terms)) + ")",
               *(max(term.removesuffix("*").split(" "), key=len) for term in terms))


def only(rules: list[tuple], *labels: str) -> list[tuple]:
    """The rules of some labels, in the order of the labels."""
    return [rule for label in labels for rule in rules if rule[0] == label]


# --- Topic screen -----------------------------------------------------------------
# Pregnancy topic cues (case ignored; two-word cues allow one space or a hyphen).
PREGNANCY_TOPIC = (
    r"placent|pregnan|gestat|trophoblast|fetal|fetus|transplacent|embryo|preeclamp|"
    r"pre[\s-]eclamp|chorion|decidua|uterine|amnio|yolk.sac|umbilical"
)
# Nanomaterial topic cues (case ignored; two-word cues allow one space or a hyphen).
NANO_TOPIC = (
    r"nanoparticle|nano[\s-]particle|gold[\s-]nano|aunp|gnp|liposom|lipid[\s-]nano|lnp|"
    r"nanocarrier|nano[\s-]carrier|nanomed|plga|polymer[\s-]nano|silver[\s-]nano|agnp|"
    r"quantum[\s-]dot|nanotube|nanocrystal|nano[\s-]formul|nanostructur|nanosphere|"
    r"dendrim|micelle|nanocomposit|nano[\s-]emulsion|exosom|vesicle|nanogel|"
    r"iron[\s-]oxide|spion|ionp|silica[\s-]nano|sio2|tio2|zno|ceo2|carbon[\s-]nano|"
    r"fullerene|graphene|nano[\s-]rod|nano[\s-]tube"
)

# --- Incidental-mention filter ----------------------------------------------------
MENTION = r"nano|liposom|lnp"
TRACKING_METHOD = r"nanoparticle tracking analysis|nta\)"
VESICLE_TITLE = r"exosom|extracellular vesicle"

# --- Core material: (label, material class, cue), first match wins ---------------
MATERIAL_RULES = [
    ("Au", "inorganic_metal", named("gold", "aunp*", "aunr*", "gnp", "gnps", "au nano*", "auric")),
    ("Ag", "inorganic_metal", named("silver", "agnp*", "ag nano*")),
    ("liposome", "lipid_based", named("liposom*", "proliposom*", "immunoliposom*")),
    ("LNP", "lipid_based", named("lipid nanoparticle*", "lnp", "lnps", "ionizable lipid*", "ionisable lipid*")),
    ("PLGA", "polymer", named("plga*", "poly lactic co glycolic*", "polylactide co glycolide*")),
    ("polystyrene", "polymer", named("polystyrene*", "nanoplastic*", "latex bead*")),
    ("TiO2", "inorganic_metal_oxide", named("tio2*", "titania", "titanium dioxide*", "anatase", "rutile")),
    ("SiO2", "inorganic_metal_oxide", named("sio2*", "silica*", "silicon dioxide*", "mesoporous silica*")),
    ("ZnO", "inorganic_metal_oxide", named("zno*", "zinc oxide*")),
    ("iron_oxide", "inorganic_metal_oxide",
     named("iron oxide*", "magnetite", "maghemite", "fe3o4*", "fe2o3*", "spio", "spion*", "magnetic nano*")),
    ("CeO2", "inorganic_metal_oxide", named("ceo2*", "ceria", "nanoceria", "cerium*")),
    ("carbon", "carbon_based",
     named("carbon nano*", "carbon black", "carbon dot*", "graphene*", "fulleren*", "fullerol*", "c60", "nanodiamond*",
           "swcnt*", "mwcnt*", "cnt", "cnts")),
    ("quantum_dot", "inorganic_semiconductor", named("quantum dot*", "qd", "qds", "cdse*", "cdte*", "cds")),
    ("dendrimer", "polymer", named("dendrimer*", "pamam", "polyamidoamine")),
    ("chitosan", "polymer", named("chitosan*", "chitin nano*")),
    ("exosome", "biological", named("exosom*", "extracellular vesicle*", "evs")),
    ("polymer_NP", "polymer", named("polymeric nano*", "polymer nano*", "polymer based nano*", "pla nano*", "pcl nano*")),
    ("lipid_NP", "lipid_based", named("lipid*", "phospholipid*", "lipoplex*", "nanostructured lipid*")),
    ("albumin", "protein_based", named("albumin nano*", "nab paclitaxel", "abraxane")),
    ("NP_unspecified", "unspecified", named("nanoparticle*", "nanoparticulate*", "nanomaterial*", "nps")),
]

# Further material rules for records left unspecified or missing, first match wins.
REFINED_MATERIAL_RULES = [
    ("zein", "protein_based", named("zein*")),
    ("albumin_NP", "protein_based", named("albumin*", "hsa nano*", "nab paclitaxel")),
    ("silk", "protein_based", named("silk*", "fibroin*", "sericin*")),
    ("dendrimer", "polymer", named("dendrimer*", "dendron*", "pamam")),
    ("nanoemulsion", "lipid_based", named("nanoemulsion*", "nano emulsion*", "self emulsifying*")),
    ("nanocomplex", "polymer", named("nanocomplex*", "polyplex*", "polyelectrolyte complex*")),
    ("siRNA_NP", "lipid_based", named("sirna nano*", "sirna loaded*", "small interfering rna nano*")),
    ("micelle", "polymer", named("micelle*", "micellar")),
    ("hydroxyapatite", "inorganic_ceramic", named("hydroxyapatite*", "nanoapatite*", "hap nano*")),
    ("Se", "inorganic_metal", named("selenium nano*", "nano selenium", "senp*", "se nano*")),
    ("Cu", "inorganic_metal", named("copper nano*", "nano copper", "copper oxide*", "cuo*", "cu nano*")),
    ("CaP", "inorganic_ceramic", named("calcium phosphate*", "cap nano*")),
]
# Materials that the refinement may replace.
REFINABLE_MATERIALS = ("NP_unspecified",)  # beside missing ones

# --- Size in nm: a stated size first, then a particle's, then any; valid 0.5 .. 10,000 ---
_NUM = r"(?<![\d.,])(\d+(?:\.\d+)?)"
_ERR = r"(?:\s*(?:±|\+/-)\s*\d+(?:\.\d+)?)?"
_NANOMETRES = _NUM + _ERR + r"[\s-]*nm(?![\p{L}\p{N}])"
SIZE_PATTERNS = [
    Cue(named("size*", "diameter*", "hydrodynamic*", "z average") + r"[^.;\d]{0,40}" + _NANOMETRES, "nm"),
    Cue(_NANOMETRES + r"(?=[^.;,\d]{0,25}(?:particle|sphere|rod|vesicle|liposome|size|diameter))", "nm"),
    Cue(_NANOMETRES, "nm"),
]
SIZE_RANGE = (0.5, 10000.0)

SIZE_METHOD_RULES = [
    ("DLS", named("dls", "dynamic light scattering", "photon correlation spectroscopy", "zetasizer")),
    ("TEM", named("tem", "transmission electron micro*", "cryo tem")),
    ("NTA", named("nta", "nanoparticle tracking*", "nanosight")),
    ("SEM", named("sem", "scanning electron micro*", "fesem")),
    ("AFM", named("afm", "atomic force micro*")),
]

SHAPE_RULES = [
    ("spherical", named("spherical*", "sphere*", "nanosphere*", "quasi spherical", "round particle*")),
    ("rod", named("rod", "rods", "nanorod*", "rod like", "rodlike")),
    ("cubic", named("cube", "cubes", "cubic", "nanocube*", "cuboid*")),
    ("star", named("star shaped", "nanostar*", "branched particle*")),
    ("wire", named("wire", "wires", "nanowire*", "fibre shaped", "nanofiber*")),
    ("plate", named("plate like", "nanoplate*", "platelet shaped", "disc", "discs", "nanodisc*", "nanodisk*", "nanosheet*")),
    ("triangular", named("triangular", "triangles", "nanoprism*", "nanotriangle*")),
]

COATING_RULES = [
    ("PEG", named("peg", "mpeg", "pegylat*", "polyethylene glycol*", "peg2000", "peg5000")),
    ("COOH", named("cooh", "carboxyl*", "carboxylat*")),
    ("NH2", named("nh2", "amine", "amines", "aminated", "amino functional*", "amine functional*")),
    ("citrate", named("citrate*")),
    ("chitosan", named("chitosan*")),
    ("PVP", named("pvp", "polyvinylpyrrolidone", "povidone")),
    ("PVA", named("pva", "polyvinyl alcohol")),
    ("BSA", named("bsa", "bovine serum albumin")),
    ("transferrin", named("transferrin*")),
    ("folate", named("folate*", "folic acid")),
    ("antibody", named("antibody*", "antibodies", "igg")),
    ("dextran", named("dextran*", "carboxydextran")),
    ("starch", named("starch*")),
    ("silica", named("silica coat*", "silica shell*", "silica*")),
    ("lipid", named("lipid coat*", "lipid shell*", "lipid bilayer*", "lipid layer*")),
]

# (label, cue, required context anywhere in the text)
_TARGETING = named("target*", "conjugat*", "functionali*", "decorated", "grafted", "ligand*")
LIGAND_RULES = [
    ("CGKRK", named("cgkrk*")),
    ("iRGD", named("irgd*")),
    ("RGD", named("rgd", "rgds", "crgd*", "cyclic rgd")),
    ("folate", named("folate*", "folic acid")),
    ("transferrin", named("transferrin*")),
    ("insulin", named("insulin"), _TARGETING),
    ("glucose", named("glucose*"), _TARGETING),
    ("aptamer", named("aptamer*")),
    ("antibody", named("antibody*", "antibodies", "nanobod*", "scfv", "fab fragment*"), _TARGETING),
    ("peptide", named("targeting peptide*", "homing peptide*", "peptide targeted", "placenta homing*")),
    ("hyaluronic_acid", named("hyaluron*"), _TARGETING),
]
NO_LIGAND = "none"

_CARRIED = named("deliver*", "encapsulat*", "loaded", "loading", "carrying", "carrier*", "cargo*", "transfect*", "release*")
PAYLOAD_RULES = [
    ("doxorubicin", named("doxorubicin*", "adriamycin", "dox")),
    ("paclitaxel", named("paclitaxel*", "taxol")),
    ("siRNA", named("sirna*", "small interfering rna*", "short interfering rna*")),
    ("mRNA", named("mrna", "messenger rna"), _CARRIED),
    ("miRNA", named("mirna*", "microrna*", "mir*"), _CARRIED),
    ("CRISPR", named("crispr*", "cas9*")),
    ("insulin", named("insulin"), _CARRIED),
    ("metformin", named("metformin")),
    ("dexamethasone", named("dexamethasone*")),
    ("curcumin", named("curcumin*")),
    ("anakinra", named("anakinra", "interleukin 1 receptor antagonist")),
    ("growth_factor", named("growth factor*", "igf*", "vegf*"), _CARRIED),
    ("antioxidant", named("antioxidant*", "mitoq", "resveratrol"), _CARRIED),
    ("aspirin", named("aspirin", "acetylsalicylic acid")),
    ("heparin", named("heparin*", "enoxaparin")),
    ("progesterone", named("progesterone*")),
    ("oxytocin", named("oxytocin*")),
    ("pDNA", named("pdna", "plasmid*", "dna vaccine*"), _CARRIED),
]
NO_PAYLOAD = "none"

# --- Surface charge ---------------------------------------------------------------
# Zeta value: "zeta", a gap of up to 40 characters, a separator, a signed number with an
# optional "± error", then mV. Signs may be + - or the minus sign U+2212.
ZETA_PATTERN = Cue(
    r"zeta.{0,40}?(?:of|=|:|\s)\s*([+\-−]?\d+(?:\.\d+)?)(?:\s*±\s*\d+(?:\.\d+)?)?\s*mv", "zeta"
)
CHARGE_THRESHOLD_MV = 10.0
CHARGE_WORDING_RULES = [
    ("positive", Cue(r"positive.{0,10}?charge|cation|positively charged", "positive", "cation")),
    ("negative", Cue(r"negative.{0,10}?charge|anion|negatively charged", "negative", "anion")),
    ("neutral", Cue(r"neutral.{0,10}?charge|uncharged|zwitterion", "neutral", "uncharged", "zwitterion")),
]

# --- Study model, cell lines, species ---------------------------------------------
_PLACENTAL_LINES = ("bewo*", "jeg 3*", "jeg3*", "jar cell*", "htr 8*", "swan 71")
MODEL_RULES = [
    ("in_vivo", named("in vivo", "mouse", "mice", "murine", "rat", "rats", "rabbit*", "sheep", "dams", "animal model*")),
    ("in_vitro", named("in vitro", "cell culture*", "cultured*", "monolayer*", "transwell*", "organoid*", *_PLACENTAL_LINES)),
    ("ex_vivo", named("ex vivo", "perfused placenta*", "placental perfusion", "explant*", "perfusion model*")),
    ("in_silico", named("in silico", "simulat*", "computational*", "pbpk*", "molecular docking", "machine learning")),
]

MATERNAL_CELL_LINE_RULES = [
    ("BeWo", named("bewo*")),
    ("JEG-3", named("jeg 3*", "jeg3*")),
    ("JAR", named("jar", "jar cell*")),
    ("HTR-8/SVneo", named("htr 8*", "htr8*", "swan 71")),
    ("primary_trophoblast", named("primary trophoblast*", "primary human trophoblast*", "primary cytotrophoblast*")),
]
FETAL_CELL_LINE_RULES = [
    ("HUVEC", named("huvec*", "umbilical vein endothelial*")),
    ("HPEC-A2", named("hpec*", "placental endothelial cell*")),
]

SPECIES_RULES = [
    ("mouse", named("mouse", "mice", "murine", "c57bl*", "balb*")),
    ("rat", named("rat", "rats", "sprague dawley", "wistar")),
    ("human", named("human*", "women", "woman", "patient*", "volunteer*", *_PLACENTAL_LINES)),
    ("rabbit", named("rabbit*")),
    ("sheep", named("sheep", "ewe", "ewes", "ovine")),
    ("zebrafish", named("zebrafish", "danio rerio")),
    ("guinea_pig", named("guinea pig*")),
]

# --- Gestational stage --------------------------------------------------------------
# A day: gd / gestational day / embryonic day / ed / e starting a word, then a number.
STAGE_DAY_PATTERN = (
    r"(?<![\p{L}\p{N}])(?:gd|gestational day|embryonic day|ed|e)\s*(\d+(?:\.\d+)?)"
)
STAGE_RULES = [
    ("first_trimester", Cue(r"first trimester|1st trimester", "trimester")),
    ("second_trimester", Cue(r"second trimester|2nd trimester", "trimester")),
    ("third_trimester", Cue(r"third trimester|3rd trimester", "trimester")),
    ("term", Cue(r"\bterm\b.{0,10}placent|term pregnan|at term|full-term|full term", "term")),
    ("preterm", Cue(r"preterm|pre-term", "term")),
    ("early_pregnancy", Cue(r"early pregnan", "early pregnan")),
    ("late_pregnancy", Cue(r"late pregnan|late gestation", "late pregnan", "late gestation")),
    ("mid_pregnancy", Cue(r"mid.pregnan|mid.gestation", "mid")),
]

ROUTE_RULES = [
    ("IV", named("intravenous*", "iv", "i.v.", "tail vein", "injected into the vein")),
    ("oral", named("oral", "orally", "gavage*", "ingest*", "dietary", "drinking water", "per os")),
    ("inhalation", named("inhal*", "intranasal*", "intratracheal*", "aerosol*", "airborne", "nose only")),
    ("IP", named("intraperitoneal*", "i.p.", "ip injection*")),
    ("SC", named("subcutaneous*", "s.c.")),
    ("IM", named("intramuscular*", "i.m.")),
    ("dermal", named("dermal*", "transdermal*", "topical*", "skin application")),
    ("apical_in_vitro", named("apical*", "basolateral*", "transwell*")),
    ("maternal_circuit", named("maternal circuit*", "maternal circulation", "maternal side", "perfus*")),
]

# --- Dose: units in priority order (not text order), no conversion -----------------
def _amount(mass: str, per: str = "") -> str:
    """A number with an optional error, a unit and what it is given per (``/`` or ``-1``)."""
    return _NUM + _ERR + r"\s*" + mass + (rf"(?:\s*/\s*{per}|\s*{per}\s*[-−]1)(?!\p{{L}})" if per else "")


_MICROGRAM = "(?:[uµμ]g|mcg)"
DOSE_RULES = [
    ("mg_kg", Cue(_amount("mg", "kg"), "kg"), False),
    ("ug_mL", Cue(_amount(_MICROGRAM, "ml"), "ml"), False),
    ("mg_mL", Cue(_amount("mg", "ml"), "ml"), False),
    ("ug_kg", Cue(_amount(_MICROGRAM, "kg"), "kg"), False),
    # nanomolar is told from nanometres by case, so it runs on the original text
    ("nM", Cue(_amount(r"(?:nM|nmol)\b"), "nM", "nmol"), True),
    ("ppm", Cue(_amount(r"ppm\b"), "ppm"), False),
]

# --- Exposure duration ----------------------------------------------------------------
DURATION_HOURS = r"(\d+(?:\.\d+)?)\s*(?:h|hr|hour)s?(?:\s|\.|$)"
DURATION_DAYS = r"(\d+)\s*(?:d|day)s?\s+(?:exposure|treatment|incubat)"
DURATION_MINUTES = r"(\d+)\s*(?:min|minute)s?\s+(?:exposure|treatment|incubat)"

# --- Outcomes -------------------------------------------------------------------------
TRANSLOCATION_CUE = Cue(
    r"translocat|cross.{0,10}?placent|fetal.{0,10}?transfer|placental.{0,10}?transfer|"
    r"penetrat.{0,10}?placent", "translocat", "cross", "transfer", "penetrat"
)
TRANSLOCATION_NEGATION = (
    r"no translocat|did not cross|unable to cross|no.{0,10}?transfer|prevent.{0,10}?transfer|"
    r"block.{0,10}?transfer|not detect|no evidence|negligible"
)
# "12.5% transfer" / "transfer of 12.5%": lazy gaps keep the whole number.
PERCENT_BEFORE = Cue(r"(\d+(?:\.\d+)?)\s*%\s*(?:translocat|transfer|cross|transport)", "%")
PERCENT_AFTER = Cue(r"(?:translocat|transfer).{0,30}?(\d+(?:\.\d+)?)\s*%", "%")

ACCUMULATION_NEGATION = Cue(
    r"no.{0,10}?accumul.{0,10}?placent|no.{0,10}?placental.{0,10}?uptake|"
    r"not.{0,10}?retain.{0,10}?placent", "accumul", "uptake", "retain"
)
ACCUMULATION_CUE = Cue(
    r"placental.{0,15}?accumul|accumulat.{0,15}?placent|placental.{0,10}?uptake|"
    r"retain.{0,15}?placent|placental.{0,10}?deposition|deposit.{0,15}?placent|"
    r"tropism.{0,10}?placent|placental.{0,10}?retention", "placent"
)

TOXICITY_CUE = named("cytotoxic*", "toxic*", "embryotoxic*", "cell death", "viability", "apopto*", "necro*", "ldh", "mtt")
TOXICITY_NEGATION = (
    named("biocompatible", "biocompatibility", "nontoxic", "non toxic", "non cytotoxic", "well tolerated", "safe",
          "no adverse*", "harmless")
    + "|" + named("no", "not", "without", "low", "negligible", "minimal", "absence of")
    + r"[^.;]{0,20}" + named("cytotoxic*", "toxic*", "cell death", "loss of viability")
)
TOXICITY_TYPE_RULES = [
    ("apoptosis", named("apopto*", "caspase*")),
    ("necrosis", named("necrosis", "necrotic")),
    ("oxidative_stress", named("oxidative stress", "oxidative damage", "reactive oxygen*", "ros")),
    ("inflammation", named("inflammat*", "proinflammat*", "cytokine*", "interleukin*", "tnf*")),
    ("genotoxicity", named("genotox*", "dna damage", "dna strand break*", "mutagen*", "comet assay")),
]
TOXICITY_DEFAULT_TYPE = "cytotoxicity"
TOXICITY_MAX_TYPES = 5

DETECTION_RULES = [
    ("ICP-MS", named("icp ms", "icp oes", "icp aes", "inductively coupled plasma*")),
    ("LA-ICP-MS", named("la icp*", "laser ablation*")),
    ("fluorescence", named("fluorescen*", "fluorophore*", "confocal*", "flow cytometry", "ivis")),
    ("TEM", named("tem", "transmission electron micro*")),
    ("SEM", named("sem", "scanning electron micro*")),
    ("dark_field", named("dark field*", "hyperspectral*")),
    ("CT", named("computed tomography", "micro ct", "ct imaging", "ct scan*")),
    ("MRI", named("mri", "magnetic resonance imaging")),
    ("PET", named("positron emission*", "pet imaging", "pet ct")),
    ("SPECT", named("spect", "single photon emission*")),
    ("Raman", named("raman", "sers")),
    ("ELISA", named("elisa*", "immunosorbent*")),
    ("western_blot", named("western blot*", "immunoblot*")),
    ("qPCR", named("qpcr", "rt pcr", "rt qpcr", "real time pcr", "quantitative pcr")),
    ("histology", named("histolog*", "histopatholog*", "immunohistochem*", "haematoxylin", "hematoxylin")),
    ("UV-Vis", named("uv vis*", "spectrophotomet*", "absorbance")),
    ("mass_spec", named("mass spectromet*", "lc ms*", "gc ms", "hplc*", "maldi*")),
]

INDIRECT_EFFECT_RULES = [
    ("FGR", named("fetal growth restriction", "intrauterine growth*", "growth restrict*", "growth retardation", "fgr", "iugr")),
    ("preterm_birth", named("preterm birth*", "preterm labo*", "preterm deliver*", "premature birth*", "premature labo*")),
    ("preeclampsia", named("preeclamp*", "pre eclamp*", "gestational hypertension")),
    ("fetal_loss", named("resorption*", "resorbed", "miscarriage*", "stillbirth*", "fetal death*", "fetal loss*", "abortion*")),
    ("placental_dysfunction", named("placental dysfunction", "placental insufficiency", "placental damage", "placental injury")),
    ("inflammation", named("placental inflammation", "inflammation", "chorioamnionitis", "villitis")),
    ("oxidative_stress", named("placental oxidative stress", "oxidative stress in the placenta", "oxidative stress in placenta*")),
    ("low_birth_weight", named("birth weight", "birthweight", "small for gestational age", "fetal weight", "sga")),
    ("malformation", named("malformation*", "malformed", "teratogen*", "birth defect*", "congenital*", "skeletal anomal*")),
]

_SPREAD = named("biodistribut*", "distribut*", "accumulat*", "deposit*", "organ", "organs", "detected in", "found in")
ORGAN_RULES = [
    ("liver", named("liver*", "hepatic", "hepatocyte*", "kupffer*"), _SPREAD),
    ("spleen", named("spleen*", "splenic"), _SPREAD),
    ("kidney", named("kidney*", "renal", "glomerul*"), _SPREAD),
    ("lung", named("lung", "lungs", "pulmonary", "alveol*"), _SPREAD),
    ("brain", named("brain*", "cerebral", "hippocamp*"), _SPREAD),
    ("heart", named("heart*", "cardiac", "myocard*"), _SPREAD),
]

# --- Brief pack: one label per field, all *first* rules, for the commonest labels ------
BRIEF_MATERIAL_RULES = only(MATERIAL_RULES, "Au", "Ag", "liposome", "LNP", "PLGA", "polystyrene", "TiO2", "SiO2",
                            "NP_unspecified")
BRIEF_MODEL_RULES = only(MODEL_RULES, "in_vivo", "in_vitro", "ex_vivo")
BRIEF_SPECIES_RULES = only(SPECIES_RULES, "mouse", "rat", "human")
BRIEF_SIZE_PATTERN = SIZE_PATTERNS[-1]
BRIEF_ROUTE_RULES = only(ROUTE_RULES, "IV", "oral")
BRIEF_TRANSLOCATION_CUE = TRANSLOCATION_CUE
BRIEF_TRANSLOCATION_NEGATION = TRANSLOCATION_NEGATION
BRIEF_TOXICITY_NEGATION = TOXICITY_NEGATION
BRIEF_TOXICITY_CUE = TOXICITY_CUE
BRIEF_COATING_RULES = only(COATING_RULES, "PEG", "COOH", "citrate")
BRIEF_DETECTION_RULES = only(DETECTION_RULES, "ICP-MS", "fluorescence", "TEM")
BRIEF_STAGE_DAY_PATTERN = STAGE_DAY_PATTERN
BRIEF_STAGE_RULES = only(STAGE_RULES, "term")
BRIEF_LIGAND_RULES = only(LIGAND_RULES, "CGKRK", "iRGD", "folate")
BRIEF_PAYLOAD_RULES = [rule[:2] for rule in only(PAYLOAD_RULES, "siRNA", "mRNA", "doxorubicin")]
BRIEF_EFFECT_RULES = only(INDIRECT_EFFECT_RULES, "FGR", "preeclampsia")
BRIEF_NOTES_CHARS = 120

# --- Full-text pack: fills for missing fields from landed articles ---------------------
FULLTEXT_SIZE_PATTERNS = SIZE_PATTERNS[:2]
FULLTEXT_SIZE_METHOD_RULES = only(SIZE_METHOD_RULES, "DLS", "TEM", "NTA")
FULLTEXT_DOSE_RULES = DOSE_RULES[:2]
FULLTEXT_STAGE_RULES = BRIEF_STAGE_RULES
FULLTEXT_ROUTE_RULES = BRIEF_ROUTE_RULES
FULLTEXT_HOURS = DURATION_HOURS
# Placental tissue uptake: "placent", up to 20 characters, a mass per gram of tissue.
UPTAKE_PATTERN = r"placent.{0,20}?(\d+(?:\.\d+)?)\s*(ug|µg|μg|ng)\s*/\s*g"
FULLTEXT_MATERNAL_CELL_RULES = only(MATERNAL_CELL_LINE_RULES, "BeWo", "JEG-3", "HTR-8/SVneo")
FULLTEXT_DETECTION_RULES = only(DETECTION_RULES, "ICP-MS", "fluorescence", "histology", "dark_field", "CT")
FULLTEXT_SHAPE_RULES = only(SHAPE_RULES, "spherical", "rod")
FULLTEXT_COATING_RULES = only(COATING_RULES, "PEG", "COOH", "citrate", "chitosan")
FULLTEXT_ORGAN_RULES = only(ORGAN_RULES, "liver", "spleen", "kidney")
# Materials whose sparse records are worth filling from full text.
FULLTEXT_COHORT = ("Au", "liposome", "LNP", "lipid_NP")
