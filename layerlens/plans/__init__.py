"""Jobs over a collection folder: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the collection's Parquet tables (xray_entries,
xray_files, image_features, finding_scores, entry_lines, access_grants). Jobs that
write layers or models write below the session's shared folder (see
``layerlens.session.shared_dir``).
"""
