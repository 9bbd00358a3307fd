-- uses: labelled_fact
SELECT * EXCLUDE (amount), amount AS line_amount_azn FROM labelled_fact
