"""Explicit schemas for the input tables.

Schema inference is avoided because it drops fields that are always missing, which are exactly the ones to report.
"""

CHANGE_LOG_SCHEMA = "tpt_id_key string, create_date timestamp, arrived_at timestamp"

CATALOG_SCHEMA = """
    field_testing_id bigint, tpt_id_key string, field_testing_type string,
    field_testing_type_code_id bigint, status_code_id bigint, field_year string
"""

CODES_SCHEMA = "code_id bigint, code_value string, decode1 string"

PARENT_LINKS_SCHEMA = "field_testing_id bigint, td_key string"

KEY_LIST_SCHEMA = "tpt_id_key string, doc_type string"

RULE_REGISTRY_SCHEMA = """
    rule_name string, doc_type string, key_length int, root string, status int, version string,
    selection array<string>, attribute_mapping string
"""

FIELD_WEIGHTS_SCHEMA = """
    version string, field string, status int, region string, trial string, indication string,
    weight int, exception string, section string
"""

DECLARED_PROFILES_SCHEMA = (
    "tpt_id_key string, region string, trial string, indication string"
)

POLL_RUNS_SCHEMA = "run_id bigint, scheduled_at timestamp, attempt int, started_at timestamp, state string"

SERVICE_CALLS_SCHEMA = """
    run_id bigint, tpt_id_key string, rule_name string, service string,
    started_at timestamp, ended_at timestamp, http_status int, body string
"""

STORED_RESULTS_SCHEMA = """
    tpt_id_key string, trial_year int, timestamp string, doc_type string,
    rule_results array<struct<
        rule_name string, version string, score decimal(7,4), missing_fields array<string>, input string>>,
    compressed_input binary
"""

PLAN_DOCUMENT_SCHEMA = """
    tptIdKey string, siteType string, experimentalSeason string, dataDeadline string,
    gepCode string, gepCertification string, controlFieldCode string,
    plannedNumberOfApplications int, plannedNumberOfAssessments int, numberOfReplicates int,
    keywords array<string>, projectNumbers array<string>, guidelines array<string>,
    crops array<struct<name string>>,
    targets array<struct<name string>>,
    trialResponsibles array<struct<
        siteName string, internalValue string, testType string, hasName boolean, plannedNumberOfTrials int>>,
    plannedAssessments array<struct<
        partRated string, sampleSize double, sampleSizeUnit string, ratingDataType string,
        standardEvaluationId string, assessmentCode string,
        target struct<name string>, crop struct<name string>>>,
    treatments array<struct<applications array<struct<
        applicationCode string, applicationTiming string,
        crops array<struct<cropStageCode string>>,
        products array<struct<equipment struct<method string, placement string>>>>>>>
"""

TRIAL_DOCUMENT_SCHEMA = """
    tptIdKey string, status string, quality string, objectivesFulfilled string, tillageType string,
    location struct<city string, country string, latitude double, longitude double>,
    soil struct<texture string>,
    targets array<struct<name string>>,
    crops array<struct<name string, variety string, planting struct<
        date string, rate double, rateUnit string, seedCount double, seedCountUnit string,
        depth double, depthUnit string>>>,
    treatments array<struct<
        applications array<struct<
            applicationCode string, date string, applicationTiming string,
            percentRelativeHumidity double, airTemperature double, airTemperatureUnit string,
            percentCloudCover double, windStrength string, plantCondition string,
            soilMoisture string, soilCondition string,
            crops array<struct<
                percentageCropCoverage double, plantingCondition string,
                cropStage string, percentageAtCropStage double,
                maxCropStage string, percentageAtMaxCropStage double,
                minCropStage string, percentageAtMinCropStage double>>,
            targets array<struct<
                targetStage string, percentageAtTargetStage double,
                maxTargetStage string, percentageAtMaxTargetStage double,
                minTargetStage string, percentageAtMinTargetStage double>>,
            products array<struct<equipment struct<
                method string, placement string, equipmentType string, propellantType string,
                diluentCarrier string, sprayVolume double, sprayVolumeUnit string>>>>>,
        assessmentMeanValues array<struct<
            standardEvaluationId string, label string, target struct<name string>,
            targetStage string, cropStage string, partRated string, ratingType string, unit string,
            sampleSize double, sampleSizeUnit string, date string, assessmentCode string>>>>
"""

# The document service's root collections and their document schemas.
TD_ROOT = "trialDescriptions"
PROTOCOL_ROOT = "protocols"
TRIAL_ROOT = "fieldtrials"
PLAN_ROOTS = (TD_ROOT, PROTOCOL_ROOT)
DOCUMENT_SCHEMA_BY_ROOT = {
    TD_ROOT: PLAN_DOCUMENT_SCHEMA,
    PROTOCOL_ROOT: PLAN_DOCUMENT_SCHEMA,
    TRIAL_ROOT: TRIAL_DOCUMENT_SCHEMA,
}
