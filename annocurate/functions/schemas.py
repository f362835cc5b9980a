"""Target-table specifications and the compound property name map.

A ``TableSpec`` lists the declared columns in order, with Spark type, an
optional maximum length (checked by the constraint audit, never enforced by
Spark) and whether the column may be null.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_len: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


# Compound property names as the property service returns them, mapped to the
# snake-case column names of the compound tables, in the service's order.
PROPERTY_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("Title", "title", "string"),
    ("MolecularFormula", "molecular_formula", "string"),
    ("MolecularWeight", "molecular_weight", "string"),
    ("SMILES", "smiles", "string"),
    ("ConnectivitySMILES", "connectivity_smiles", "string"),
    ("InChI", "inchi", "string"),
    ("InChIKey", "inchikey", "string"),
    ("IUPACName", "iupac_name", "string"),
    ("XLogP", "xlogp", "double"),
    ("ExactMass", "exact_mass", "string"),
    ("MonoisotopicMass", "monoisotopic_mass", "string"),
    ("TPSA", "tpsa", "double"),
    ("Complexity", "complexity", "int"),
    ("Charge", "charge", "int"),
    ("HBondDonorCount", "h_bond_donor_count", "int"),
    ("HBondAcceptorCount", "h_bond_acceptor_count", "int"),
    ("RotatableBondCount", "rotatable_bond_count", "int"),
    ("HeavyAtomCount", "heavy_atom_count", "int"),
    ("IsotopeAtomCount", "isotope_atom_count", "int"),
    ("AtomStereoCount", "atom_stereo_count", "int"),
    ("DefinedAtomStereoCount", "defined_atom_stereo_count", "int"),
    ("UndefinedAtomStereoCount", "undefined_atom_stereo_count", "int"),
    ("BondStereoCount", "bond_stereo_count", "int"),
    ("DefinedBondStereoCount", "defined_bond_stereo_count", "int"),
    ("UndefinedBondStereoCount", "undefined_bond_stereo_count", "int"),
    ("CovalentUnitCount", "covalent_unit_count", "int"),
    ("Volume3D", "volume_3d", "double"),
    ("XStericQuadrupole3D", "x_steric_quadrupole_3d", "double"),
    ("YStericQuadrupole3D", "y_steric_quadrupole_3d", "double"),
    ("ZStericQuadrupole3D", "z_steric_quadrupole_3d", "double"),
    ("FeatureCount3D", "feature_count_3d", "int"),
    ("FeatureAcceptorCount3D", "feature_acceptor_count_3d", "int"),
    ("FeatureDonorCount3D", "feature_donor_count_3d", "int"),
    ("FeatureAnionCount3D", "feature_anion_count_3d", "int"),
    ("FeatureCationCount3D", "feature_cation_count_3d", "int"),
    ("FeatureRingCount3D", "feature_ring_count_3d", "int"),
    ("FeatureHydrophobeCount3D", "feature_hydrophobe_count_3d", "int"),
    ("ConformerModelRMSD3D", "conformer_model_rmsd_3d", "double"),
    ("EffectiveRotorCount3D", "effective_rotor_count_3d", "int"),
    ("ConformerCount3D", "conformer_count_3d", "int"),
    ("Fingerprint2D", "fingerprint_2d", "string"),
    ("PatentCount", "patent_count", "int"),
    ("PatentFamilyCount", "patent_family_count", "int"),
    ("LiteratureCount", "literature_count", "int"),
    ("AnnotationTypes", "annotation_types", "string"),
    ("AnnotationTypeCount", "annotation_type_count", "int"),
)

PROPERTY_RENAMES = {src: dst for src, dst, _ in PROPERTY_COLUMNS}
PROPERTY_NAMES = [dst for _, dst, _ in PROPERTY_COLUMNS]

# Column order of the compound outputs of the CID and name jobs.
COMPOUND_OUTPUT_COLUMNS = (
    ["cid", "mapped_name"] + PROPERTY_NAMES + ["molecule_chembl_id", "chembl_max_phase", "drug_like"]
)

# Declared length limits of the compound table.
_COMPOUND_LIMITS = {
    "molecule_chembl_id": 200, "molecular_formula": 300, "molecular_weight": 50,
    "smiles": 2000, "connectivity_smiles": 2000, "inchikey": 28,
    "exact_mass": 150, "monoisotopic_mass": 150,
}


def _compound_columns() -> tuple[Column, ...]:
    types = {dst: t for _, dst, t in PROPERTY_COLUMNS}
    order = (["cid", "title", "mapped_name", "molecule_chembl_id"]
             + [n for n in PROPERTY_NAMES if n != "title"]
             + ["fda_approval", "date_added"])
    types.update({"cid": "bigint", "mapped_name": "string", "molecule_chembl_id": "string",
                  "fda_approval": "boolean", "date_added": "timestamp"})
    return tuple(Column(n, types[n], _COMPOUND_LIMITS.get(n), n == "molecule_chembl_id") for n in order)


PUBCHEM_COMPOUNDS = TableSpec("pubchem_compounds", _compound_columns(), ("cid",), ("molecule_chembl_id",))

COMPOUND_SYNONYMS = TableSpec(
    "compound_synonyms",
    (Column("synonym", "string", 700), Column("pubchem_cid", "bigint"),
     Column("source", "string", 50), Column("version", "timestamp")),
    ("synonym", "pubchem_cid"),
    foreign_keys=(("pubchem_cid", "pubchem_compounds", "cid"),),
)

COMPOUND_BIOASSAYS = TableSpec(
    "compound_bioassays",
    (Column("bioassay_aid", "bigint"), Column("pubchem_cid", "bigint")),
    ("bioassay_aid", "pubchem_cid"),
    foreign_keys=(("pubchem_cid", "pubchem_compounds", "cid"), ("bioassay_aid", "bioassays", "aid")),
)

BIOASSAYS = TableSpec(
    "bioassays",
    (Column("aid", "bigint"), Column("version", "int"), Column("assay_name", "string", 512),
     Column("source_name", "string", 255), Column("source_id", "string", 255),
     Column("description_combined", "string"), Column("protocol_combined", "string"),
     Column("comment_combined", "string"), Column("activity_outcome_method", "int"),
     Column("target_name", "string"), Column("target_protein_accession", "string")),
    ("aid",),
)

TOXICITY = TableSpec(
    "toxicity",
    (Column("pubchem_cid", "bigint"), Column("dili_severity_grade", "int"),
     Column("dili_annotation", "string"), Column("hepatotoxicity_likelihood_score", "string")),
    ("pubchem_cid",),
    foreign_keys=(("pubchem_cid", "pubchem_compounds", "cid"),),
)

_VARIANT_FIELDS = (("accession", "string", 50), ("isoform", "int", None), ("mutation", "string", 50),
                   ("organism", "string", 50), ("sequence", "string", None), ("tax_id", "int", None),
                   ("version", "int", None))

CHEMBL_MECHANISM = TableSpec(
    "chembl_mechanism",
    (Column("molecule_chembl_id", "string", 200), Column("parent_molecule_chembl_id", "string", 200),
     Column("action_type", "string", 30), Column("binding_site_comment", "string", 30),
     Column("mechanism_of_action", "string"), Column("mechanism_comment", "string"),
     Column("direct_interaction", "int"), Column("disease_efficacy", "int"), Column("max_phase", "int"),
     Column("mec_id", "bigint"), Column("molecular_mechanism", "int"), Column("record_id", "bigint"),
     Column("selectivity_comment", "string"), Column("site_id", "string"),
     Column("target_chembl_id", "string", 30))
    + tuple(Column(f"variant_sequence_{f}", t, n, True) for f, t, n in _VARIANT_FIELDS),
    ("molecule_chembl_id", "mec_id"),
    foreign_keys=(("molecule_chembl_id", "pubchem_compounds", "molecule_chembl_id"),),
)
VARIANT_SEQUENCE_FIELDS = tuple(f for f, _, _ in _VARIANT_FIELDS)

# Cell-line table columns; the ones with a registry field are filled, the rest stay null.
CELL_LINE_COLUMNS = (
    "accession", "cell_line_name", "category", "date", "age_at_sampling", "sex_of_cell", "hierarchy",
    "cell_type", "derived_from_site", "donor_information", "doubling_time", "genome_ancestry",
    "hla_typing", "microsatellite_instability", "omics", "part_of", "population", "sequence_variation",
    "anecdotal", "biotechnology", "discontinued", "group_col", "misspelling", "registration", "virology",
    "caution", "characteristics", "karyotypic_information", "problematic_cell_line", "transformant",
    "miscellaneous", "from_col", "genetic_integration", "knockout_cell", "selected_for_resistance_to",
)
_CELL_LIMITS = {"accession": 32, "cell_line_name": 200, "category": 100, "age_at_sampling": 50, "sex_of_cell": 30}

CELLOSAURUS_CELL_LINES = TableSpec(
    "cellosaurus_cell_lines",
    tuple(Column(n, "string", _CELL_LIMITS.get(n), n not in _CELL_LIMITS) for n in CELL_LINE_COLUMNS),
    ("accession",),
)

CELL_LINE_SYNONYMS = TableSpec(
    "cell_line_synonyms",
    (Column("cellosaurus_accession", "string", 32), Column("synonym", "string", 100),
     Column("source", "string", 50), Column("version", "timestamp")),
    ("cellosaurus_accession", "synonym", "source"),
    foreign_keys=(("cellosaurus_accession", "cellosaurus_cell_lines", "accession"),),
)

CELL_LINE_DISEASE = TableSpec(
    "cell_line_disease",
    (Column("cellosaurus_accession", "string", 32), Column("id", "string", 32),
     Column("source", "string", 4), Column("description", "string")),
    ("cellosaurus_accession", "id", "source"),
    foreign_keys=(("cellosaurus_accession", "cellosaurus_cell_lines", "accession"),),
)

ONCOTREE = TableSpec(
    "oncotree",
    (Column("code", "string", 32), Column("name", "string"), Column("main_type", "string", 200),
     Column("color", "string", 64), Column("level", "int"), Column("parent_code", "string", 32),
     Column("external_references", "string", None, True), Column("history", "string", None, True),
     Column("revocations", "string", None, True), Column("precursors", "string", None, True),
     Column("tissue", "string", None, True), Column("version_api_identifier", "string", 100),
     Column("version_release_date", "string", 10), Column("created_at", "timestamp")),
    ("code",),
)

# The ten tables in load order: parents before children.
LOAD_ORDER = (PUBCHEM_COMPOUNDS, COMPOUND_SYNONYMS, BIOASSAYS, COMPOUND_BIOASSAYS, TOXICITY,
              CHEMBL_MECHANISM, CELLOSAURUS_CELL_LINES, CELL_LINE_SYNONYMS, CELL_LINE_DISEASE, ONCOTREE)
