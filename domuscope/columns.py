"""English-named constants for the land registry's column names and codes."""

SALE = "id_mutation"
DATE = "date_mutation"
NATURE = "nature_mutation"
PRICE = "valeur_fonciere"
COMMUNE = "code_commune"
STREET = "adresse_code_voie"
LONGITUDE = "longitude"
LATITUDE = "latitude"
TYPE = "code_type_local"
ROOMS = "nombre_pieces_principales"
LAND_USE = "code_nature_culture"
LAND_USE_LABEL = "nature_culture"
BUILT_AREA = "surface_reelle_bati"
LAND_AREA = "surface_terrain"
COORDINATES = (LONGITUDE, LATITUDE)

YEAR = "annee_mutation"
MONTH = "mois_mutation"
PERIOD = "annee_mois_mutation"

FARMLAND = "surface_terres"
GARDEN = "surface_jardins"
AMENITY_LAND = "surface_terrain_agrement"
OTHER_LAND = "surface_terrain_autre"
LAND_SUMS = (FARMLAND, GARDEN, AMENITY_LAND, OTHER_LAND)

COMMUNE_NAME = "libelle"
INCOME = "niveau_vie"
ACTIVITY = "taux_activite"
PUBLIC_TRANSPORT = "transport_commun"
POPULATION = "population"
GRADUATES = "diplome"
SCHOOLS = "ecole"
DOCTORS = "medecin"
INDICATORS = (
    INCOME,
    ACTIVITY,
    PUBLIC_TRANSPORT,
    POPULATION,
    GRADUATES,
    SCHOOLS,
    DOCTORS,
)

PUBLISHED_AT = "published_at"
REQUEST = "request_id"
RECEIVED_AT = "received_at"
ZONE = "zone_id"
CLUSTER = "cluster"
IS_TEST = "is_test"
PREDICTION = "prediction"

# Registry codes for property types.
HOUSE = 1
APARTMENT = 2
OUTBUILDING = 3

# Transaction types whose price is set by the market.
ORDINARY_NATURES = ("Vente", "Adjudication", "Echange")

# Land-use codes for built land, and the codes that have a dedicated total-area column.
BUILT_GROUND = ("S", "")
LAND_SUM_OF_USE = {"T": FARMLAND, "J": GARDEN, "AG": AMENITY_LAND}
