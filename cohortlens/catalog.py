"""Registry of the jobs exposed by the CLI."""

from cohortlens.plans import (
    cohorts,
    embeddings,
    exports,
    generative,
    imports,
    loading,
    models,
    neighbors,
    notes,
    prepare,
    publishing,
    quality,
    records,
    refresh,
    risk,
    scores,
    sites,
    warehouse,
)
from cohortlens.streaming import jobs as streams

JOBS = (
    prepare.prepare_patients_end_to_end,
    records.encounter_notes,
    records.condition_texts,
    records.lab_value_parse,
    records.first_labs,
    records.labs_median_imputed,
    records.patient_id_union,
    records.build_patient_features,
    records.features_from_csv_folder,
    records.icu_target,
    records.train_test_split,
    sites.export_file_inventory,
    sites.export_column_discovery,
    sites.site_delivery_report,
    sites.load_encounters_csv,
    sites.load_observations_csv,
    sites.folder_patient_features,
    sites.folder_icu_target,
    quality.raw_table_audit,
    quality.profile_csv_exports,
    quality.warehouse_input_audit,
    quality.observation_statistics,
    quality.approx_observation_profile,
    loading.vectorize_embeddings,
    loading.load_embeddings_jsonl,
    loading.embedding_drift,
    loading.upsert_embeddings,
    loading.upsert_patient_features,
    loading.upsert_latest_scores,
    imports.load_exported_files,
    exports.export_features_csv,
    exports.export_embeddings_jsonl,
    exports.export_alerts_csv,
    embeddings.embed_patient_notes,
    embeddings.pretrained_note_embeddings,
    embeddings.learnt_note_embeddings,
    warehouse.warehouse_end_to_end,
    publishing.publish_warehouse_tables,
    neighbors.similar_patients,
    neighbors.neighbor_distance_distribution,
    neighbors.query_panel_sample,
    neighbors.patient_neighbor_graph,
    neighbors.approx_neighbor_graph,
    neighbors.isolated_patients,
    neighbors.neighbor_lab_imputation,
    neighbors.icu_label_spread,
    cohorts.rare_pattern_cohorts,
    cohorts.rare_cohort_members,
    cohorts.rare_pattern_components,
    cohorts.lab_pattern_screen,
    cohorts.embedding_clusters,
    notes.note_neighbors,
    notes.note_neighbor_profiles,
    notes.note_distance_distributions,
    notes.note_risk_evidence,
    notes.note_icu_neighbors,
    notes.approx_note_search,
    notes.text_to_similar_patients,
    risk.patient_alerts,
    refresh.refresh_alerts_after_delivery,
    risk.records_to_alerts,
    risk.approx_risk_scores,
    risk.heuristic_risk_evaluation,
    risk.labs_mean_imputed,
    risk.training_set,
    models.holdout_icu_classifier,
    models.export_icu_probabilities,
    models.risk_model_predictions,
    models.risk_model_evaluation,
    models.score_with_saved_model,
    models.boosting_loss_curve,
    models.labs_and_text_risk_model,
    models.model_settings_comparison,
    scores.score_confusion,
    scores.score_metrics,
    scores.score_threshold_sweep,
    scores.score_calibration,
    scores.lab_rule_confusion,
    generative.ai_prompts,
    generative.ai_batch_triage,
    generative.ai_clinical_summaries,
    generative.similar_patients_ai_review,
    streams.stream_first_labs,
    streams.stream_encounter_notes,
    streams.stream_abnormal_labs,
    streams.stream_daily_confusion,
    streams.stream_embedding_upsert,
    streams.stream_note_alerts,
    streams.stream_standing_neighbors,
    streams.stream_model_scoring,
)
