-- The column "mark" without its national prefix and padding.
regexp_replace(
    if(starts_with(upper(mark), 'C'), replace(upper(mark)[2:], '-', ''), upper(mark)), {{outer_space}}, '', 'g'
)
