WITH target AS ${first_load}, batch AS ${new_rows}
FROM ${replaced_target}
